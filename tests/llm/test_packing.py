import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from corpus_rows import (
    DOCUMENT_SCHEMA,
    make_document,
    make_edge_case_documents,
    make_random_text,
    token_ids,
    with_conflicting_columns,
)

from fairday.llm import queries
from fairday.llm.packing import PackingRule, pack_documents, explode_pieces


def test_splits_pieces_to_fill_slots_unless_within_max_slack():
    assert list(PackingRule().cut(1024 + 900)) == [1024, 512, 341, 47]
    assert list(PackingRule().cut(1000)) == [1000]
    assert list(PackingRule(max_slack=1).cut(1024 + 600)) == [1024, 600]


def test_query_packs_each_token_exactly_once_with_low_padding(spark, tables):
    texts = dict(
        spark.read.parquet(f"{tables}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    pieces = sorted(queries.packed_pieces(spark, tables).collect())
    assert {piece.doc_id for piece in pieces} == set(texts)
    for doc_id, doc_pieces in groupby(pieces, lambda piece: piece.doc_id):
        expected_ids = np.array(token_ids(texts[doc_id]), "<u4")
        position = 0
        for piece in doc_pieces:
            checksum = zlib.crc32(
                expected_ids[position : position + piece.length].tobytes()
            )
            assert (piece.start, piece.doc_tokens, piece.ids_crc32) == (
                position,
                len(expected_ids),
                checksum,
            )
            position += piece.length
        assert position == len(expected_ids)
    tokens_per_sequence = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == tokens_per_sequence[piece.sequence_id]
        tokens_per_sequence[piece.sequence_id] += piece.length
    assert max(tokens_per_sequence.values()) <= 1024
    assert tokens_per_sequence.total() > 0.97 * 1024 * len(tokens_per_sequence)


@pytest.mark.parametrize("max_slack", [1 / 16, 1])
def test_sequences_contain_fixed_number_of_pieces_from_one_size_class(make, max_slack):
    rule = PackingRule(capacity=60, classes=6, max_slack=max_slack, pad_id=77)
    num_partitions = 3
    df = make(
        DOCUMENT_SCHEMA,
        [make_document(i, make_random_text(i % 25, i)) for i in range(400)],
    ).repartition(num_partitions)
    underfilled_counts = Counter()
    for sequence in pack_documents(df, rule).collect():
        (size_class,) = {rule.class_of(length) for length in sequence.lengths}
        assert sum(sequence.lengths) == sequence.n_tokens <= 60
        assert np.frombuffer(sequence.token_ids, "<u4")[
            sequence.n_tokens :
        ].tolist() == [77] * (60 - sequence.n_tokens)
        is_full = (
            len(sequence.lengths) == size_class
            if size_class < 6
            else sequence.n_tokens > 50
        )
        underfilled_counts[size_class] += not is_full
    assert (
        len(underfilled_counts) == 6
        and max(underfilled_counts.values()) <= num_partitions
    )


def test_packs_all_edge_case_rows(make):
    rows = make_edge_case_documents()
    pieces = explode_pieces(
        pack_documents(with_conflicting_columns(make(DOCUMENT_SCHEMA, rows)))
    ).collect()
    packed_tokens = Counter(
        (piece.doc_id, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.token_ids, "<u4").tolist(), start=piece.start
        )
    )
    assert packed_tokens == Counter(
        (row["doc_id"], *pair)
        for row in rows
        for pair in enumerate(token_ids(row["text"]))
    )


def test_empty_input_returns_no_sequences(make):
    assert pack_documents(make(DOCUMENT_SCHEMA, [])).collect() == []
