import math
from collections import Counter

import pytest
from corpus_rows import (
    DOCUMENT_SCHEMA,
    make_document,
    preserves_conflicting_columns,
    make_edge_case_documents,
    with_conflicting_columns,
)

from fairday.llm import queries
from fairday.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    mix_documents,
    plan_mix,
)


def test_redistributes_excess_until_no_source_exceeds_its_cap(make):
    sizes = {"B": 800, "a": 10, "b": 130, "é": 55, None: 5}
    rows = [
        make_document(i, "w " * 5, source)
        for source, size in sizes.items()
        for i in range(size // 5)
    ]
    df = make(DOCUMENT_SCHEMA, rows)
    plan = plan_mix(df, assign_cyclic_weights(df, (1, 2, 3))).collect()
    # Weights are 1, 2, 3, 1, 2. The first pass caps "a" and null; the second caps "b" and "é".
    targets = {"B": 400, "a": 30, "b": 390, "é": 165, None: 15}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert {
        source: sum(5 * row.copies for row in plan if row.source == source)
        for source in sizes
    } == targets


def test_source_totals_are_within_one_document_of_target_regardless_of_partitioning(
    spark, tables
):
    rows = queries.source_mix(spark, tables).collect()
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    sizes = {
        doc_id: len(text.encode().split())
        for doc_id, text in documents.select("doc_id", "text").collect()
    }
    assert {row.doc_id: row.size for row in rows} == sizes
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        sum(sizes.values())
    )
    for source in {row.source for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        sampling_rate = source_rows[0].target / source_rows[0].source_size
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert (
            {row.copies for row in source_rows}
            <= {math.floor(sampling_rate), math.ceil(sampling_rate)}
            <= {0, 1, 2, 3}
        )
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            < 1
        )
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) < max(
            row.size for row in source_rows
        )

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        repartitioned_rows = plan_mix(
            documents.repartition(7), assign_cyclic_weights(documents, (1, 2, 3))
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {row.doc_id: row.copies for row in repartitioned_rows} == {
        row.doc_id: row.copies for row in rows
    }


def test_mix_matches_plan_for_edge_case_rows(make):
    rows = make_edge_case_documents() + [
        make_document(1, "unweighted words", "other"),
        make_document(2, None, "wordless"),
    ]
    df = with_conflicting_columns(make(DOCUMENT_SCHEMA, rows))
    weights = make(
        "source string, weight int",
        [{"source": source, "weight": 1} for source in ("a", None, "wordless")],
    )
    settings = MixSettings(share=2.5)
    plan = plan_mix(df, weights, settings).collect()
    assert len(plan) == len(rows)
    assert [(row.source_size, row.copies) for row in plan if row.source is None] == [
        (8, 3),
        (8, 3),
    ]
    assert {row.doc_id for row in plan if row.copies == 0} == {1, 2, 100, 101, 102}
    mixed_df = mix_documents(df, weights, settings)
    mixed_rows = mixed_df.collect()
    assert mixed_df.columns == df.columns and preserves_conflicting_columns(mixed_rows)
    expected_counts = Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert Counter((row.doc_id, row.source) for row in mixed_rows) == expected_counts


def test_source_with_heavily_duplicated_row_meets_target(make):
    unique_rows = [make_document(i, f"text {i}", "b") for i in range(1, 601)]
    df = make(
        DOCUMENT_SCHEMA, [make_document(0, "same row", "a")] * 300 + unique_rows
    ).repartition(5)
    weights = make(
        "source string, weight int",
        [{"source": source, "weight": 1} for source in "ab"],
    )
    plan = plan_mix(df, weights).collect()
    assert Counter(row.copies for row in plan if row.source == "a") == {1: 150, 2: 150}
    assert Counter(row.source for row in mix_documents(df, weights).collect()) == {
        "a": 450,
        "b": 450,
    }


def test_empty_input_returns_no_rows(make):
    empty_df = make(DOCUMENT_SCHEMA, [])
    assert (
        plan_mix(empty_df, assign_cyclic_weights(empty_df, (1, 2, 3))).collect() == []
    )
