import zlib

import numpy as np
import pyarrow as pa
import pytest
from corpus_rows import (
    DOCUMENT_SCHEMA,
    make_document,
    make_edge_case_documents,
    make_random_text,
    token_ids,
    tokenizer_path,
    with_conflicting_columns,
)
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fairday.llm import pfor, queries, tokenizing
from fairday.llm.token_files import read_documents, read_range, write_tokens
from fairday.llm.tokenizing import Encoder

FUZZ_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u3000'.éß漢😀1",
    " ",
    " ",
    "the",
    "s",
    "'ll",
    "<|endoftext|>",
]


def encode_to_lists(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(tokenizer_path().read_text(), 0, False)


@settings(max_examples=600, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FUZZ_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encode_to_lists(encoder, texts) == [token_ids(text) for text in texts]


def test_cache_eviction_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 2000)
    for seed in (1, 2, 1):
        assert encode_to_lists(encoder, [make_random_text(700, seed)]) == [
            token_ids(make_random_text(700, seed))
        ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encodes_special_tokens_as_text_across_tokenizers(name):
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    reference_tokenizer.encode_special_tokens = True
    texts = ["Some  Words <|endoftext|> and more", ""]
    expected = [
        [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 9]
        for text in texts
    ]
    assert (
        encode_to_lists(Encoder(tokenizer_path(name).read_text(), 9, True), texts)
        == expected
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.integers(0, 2**32),
    st.integers(0, 700),
    st.integers(0, 32),
    st.sampled_from([0.01, 0.5, 0.9, 1.0]),
)
def test_pfor_round_trips_arbitrary_ranges(seed, count, bit_width, percentile):
    rng = np.random.default_rng(seed)
    values = rng.integers(np.where(rng.random(count) < 0.05, 2**32, 2**bit_width))
    data, block_offsets = pfor.encode(values, percentile)
    start, stop = sorted(rng.integers(count + 1, size=2))
    assert np.array_equal(pfor.decode(data, block_offsets, 0, count), values)
    assert np.array_equal(
        pfor.decode(data, block_offsets, start, stop), values[start:stop]
    )


def test_pfor_stores_outliers_as_exceptions_without_increasing_bit_width():
    values = 1_000_000 + np.arange(128) % 8
    values[5] += 2**18
    data, block_offsets = pfor.encode(values, 0.9)
    assert block_offsets.tolist() == [0, 7 + 3 * 16 + 3]
    assert data[:7].tobytes() == (1_000_000).to_bytes(4, "little") + bytes([3, 1, 2])
    assert data[-3:].tobytes() == bytes([5]) + (2**15).to_bytes(2, "little")


def test_query_matches_reference_encoding(spark, small_tables):
    expected, start = [], 0
    documents = spark.read.parquet(f"{small_tables}/documents.parquet")
    for doc_id, text in sorted(documents.select("doc_id", "text").collect()):
        ids = np.array(token_ids(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.stored_token_ids(spark, small_tables).collect()))
        == expected
    )


def test_edge_case_rows_round_trip_across_multiple_shards(spark, make, output):
    rows = make_edge_case_documents() + [
        make_document(200 + i, make_random_text(50, i)) for i in range(40)
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_tokens(with_conflicting_columns(make(DOCUMENT_SCHEMA, rows)), output)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert spark.read.parquet(f"{output}/shards").count() > 3
    stored_rows = read_documents(spark, output).orderBy("start").collect()
    ids = [np.frombuffer(row.token_ids, "<u4").tolist() for row in stored_rows]
    assert [row.doc_id or 0 for row in stored_rows] == sorted(
        row["doc_id"] or 0 for row in rows
    )
    assert [row.start for row in stored_rows] == np.cumsum([0, *map(len, ids)])[
        :-1
    ].tolist()
    expected = sorted((row["doc_id"] or 0, token_ids(row["text"])) for row in rows)
    assert (
        sorted(
            (row.doc_id or 0, doc_token_ids)
            for row, doc_token_ids in zip(stored_rows, ids)
        )
        == expected
    )

    stream = b"".join(row.token_ids for row in stored_rows)
    range_rows = sorted(read_range(spark, output, 39_000, 43_001).collect())
    assert (
        b"".join(row.token_ids for row in range_rows) == stream[4 * 39_000 : 4 * 43_001]
    )
    assert read_range(spark, output, len(stream), len(stream) + 5).collect() == []


def test_empty_input_writes_no_documents(spark, make, output):
    write_tokens(make(DOCUMENT_SCHEMA, []), output)
    assert read_documents(spark, output).collect() == []
