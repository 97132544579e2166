import zlib

import numpy as np
import pytest
from corpus_rows import (
    DOCUMENT_SCHEMA,
    make_document,
    preserves_conflicting_columns,
    make_random_text,
    with_conflicting_columns,
)

from fairday.llm import queries
from fairday.llm.language import (
    TrainingSettings,
    drop_rejected,
    identify_languages,
    train_identifier,
)

# Two synthetic languages with overlapping alphabets.
ALPHABETS = {"north": "aeiklmnö", "south": "aeiprstñ"}
SMALL_TRAINING_SETTINGS = TrainingSettings(max_documents=120)


@pytest.fixture(scope="module")
def labelled(make):
    rows = [
        make_document(i, make_random_text(40, i, alphabet), lang=lang)
        for lang, alphabet in ALPHABETS.items()
        for i in range(200)
    ]
    return make(
        DOCUMENT_SCHEMA,
        [
            *rows,
            *rows[:1] * 200,
            make_document(1, None, lang="mute"),
            make_document(2, "no label"),
        ],
    )


@pytest.fixture(scope="module")
def identifier(labelled):
    return train_identifier(labelled, SMALL_TRAINING_SETTINGS)


def test_held_out_predictions_are_accurate_and_calibrated(spark, tables):
    true_labels = dict(
        spark.read.parquet(f"{tables}/documents.parquet")
        .select("doc_id", "lang")
        .collect()
    )
    rows = queries.document_languages(spark, tables).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        i: zlib.crc32(str(i).encode()) % 4 == 2 for i in true_labels
    }
    held_out = [row for row in rows if row.held_out]
    accuracy = np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out])
    assert accuracy > 0.97
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.02)
    assert np.mean([row.rejected for row in rows]) < 0.02


def test_handles_edge_case_texts(make, identifier):
    north_text = make_random_text(30, 999, ALPHABETS["north"])
    south_text = make_random_text(60_000, 999, ALPHABETS["south"])
    unknown_text = "Это другой язык " * 20
    ambiguous_text = "ea ia ae ei aie"
    texts = [
        None,
        "",
        "12 ... 😀",
        north_text.upper(),
        north_text.upper(),
        f"{north_text} {south_text}",
        unknown_text,
        ambiguous_text,
    ]
    df = with_conflicting_columns(
        make(DOCUMENT_SCHEMA, [make_document(i, text) for i, text in enumerate(texts)])
    )
    rows = sorted(identify_languages(df, identifier, min_score=0.9).collect())
    assert identifier.languages == ("north", "south") and preserves_conflicting_columns(
        rows
    )
    assert [row.lang_pred for row in rows[:6]] == [
        "und",
        "und",
        "und",
        "north",
        "north",
        "south",
    ]
    assert [row.score for row in rows[:3]] == [0, 0, 0] and all(
        0.5 <= row.score <= 1 for row in rows[3:]
    )
    assert [row.doc_id for row in rows if not row.rejected] == [3, 4, 5]
    accepted_df = drop_rejected(df, identifier, min_score=0.9)
    assert accepted_df.columns == df.columns and sorted(
        row.doc_id for row in accepted_df.collect()
    ) == [3, 4, 5]


def test_training_does_not_depend_on_partitioning(labelled, identifier):
    retrained = train_identifier(
        with_conflicting_columns(labelled).repartition(5), SMALL_TRAINING_SETTINGS
    )
    assert np.array_equal(retrained.model.embeddings, identifier.model.embeddings)


def test_untrained_identifier_predicts_undetermined_without_rejecting_valid_text(make):
    empty_df = make(DOCUMENT_SCHEMA, [])
    untrained = train_identifier(empty_df)
    assert identify_languages(empty_df, untrained).collect() == []
    rows = sorted(
        identify_languages(
            make(DOCUMENT_SCHEMA, [make_document(1, "words"), make_document(2, None)]),
            untrained,
        ).collect()
    )
    assert [(row.lang_pred, row.score, row.rejected) for row in rows] == [
        ("und", 0, False),
        ("und", 0, True),
    ]
