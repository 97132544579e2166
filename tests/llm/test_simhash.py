import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from corpus_rows import (
    DOCUMENT_SCHEMA,
    make_document,
    preserves_conflicting_columns,
    make_edge_case_documents,
    make_random_text,
    reference_connected_components,
    with_conflicting_columns,
)

from fairday.llm import queries
from fairday.llm.pigeonring import chain_thresholds, ring_starts, find_spanning_edges
from fairday.llm.simhash import drop_near_duplicates, find_near_duplicate_groups


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> np.uint64(bit) & 1) > len(hashes)
    )


def find_pairs_within_distance(
    fingerprints: dict[int, int], max_distance: int = 2
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def test_query_matches_brute_force(spark, make, tables, tmp_path):
    texts = dict(
        spark.read.parquet(f"{tables}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    words = make_random_text(700, seed=2).split()
    texts |= {9000 - step: " ".join(words[: 500 + 4 * step]) for step in range(50)}
    make(
        DOCUMENT_SCHEMA, [make_document(*pair) for pair in texts.items()]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    groups = reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints)
    )
    assert len(set(groups.values())) < len(set(fingerprints.values())) - 10
    actual = {
        row.doc_id: row[1:3]
        for row in queries.simhash_groups(spark, str(tmp_path)).collect()
    }
    assert actual == {
        doc_id: (f"{fingerprints[doc_id]:016x}", groups[doc_id]) for doc_id in texts
    }


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_pigeonring_filter_has_no_false_negatives(distance):
    first_ring = ring_starts(0, distance)
    thresholds = [threshold for threshold in chain_thresholds(distance) if threshold]
    for equal_mask in (0, first_ring[0].key_mask):
        starts = ring_starts(equal_mask, distance)
        for flipped_bits in combinations(
            [1 << bit for bit in range(64) if not equal_mask >> bit & 1], distance
        ):
            assert any(
                not sum(flipped_bits) & start.key_mask
                and all(
                    (sum(flipped_bits) & mask).bit_count() <= threshold
                    for mask, threshold in zip(start.chain_masks, thresholds)
                )
                for start in starts
            )


def test_splitting_oversized_buckets_preserves_connected_components(make):
    rng = random.Random(3)
    values = {
        -1 ^ sum(1 << bit for bit in rng.sample(range(40), rng.randint(1, 5)))
        for _ in range(400)
    }
    fingerprints = {value: value for value in values}
    edges = find_spanning_edges(
        make("fingerprint long", [{"fingerprint": value} for value in values]), 2, 24
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints)
    )


def test_assigns_expected_groups_to_edge_case_rows(make):
    rows = make_edge_case_documents()
    actual = find_near_duplicate_groups(
        with_conflicting_columns(make(DOCUMENT_SCHEMA, rows))
    ).collect()
    assert sorted(row.fingerprint % 2**64 for row in actual) == sorted(
        reference_simhash(row["text"]) for row in rows
    )
    assert {row.doc_id: row.component_id for row in actual if row.fingerprint == 0} == {
        100: 100,
        101: 100,
        102: 100,
    }
    assert sorted(row.component_size for row in actual if row.doc_id == 7) == [1, 2, 2]
    assert [row.component_id for row in actual if row.doc_id is None] == [None]


def test_deduplication_keeps_one_row_per_group(make):
    text = make_random_text(3000, seed=1)
    duplicates = [
        make_document(None, text),
        make_document(3, text.upper()),
        make_document(2, text + " more"),
        make_document(None, "nameless"),
    ]
    df = with_conflicting_columns(
        make(DOCUMENT_SCHEMA, make_edge_case_documents() + duplicates + duplicates[-1:])
    )
    deduplicated_df = drop_near_duplicates(df)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == df.columns and preserves_conflicting_columns(rows)
    assert sorted(row.doc_id or 0 for row in rows) == [
        0,
        0,
        2,
        7,
        7,
        100,
        103,
        104,
        105,
        106,
    ]


def test_empty_input_returns_no_rows(make):
    assert find_near_duplicate_groups(make(DOCUMENT_SCHEMA, [])).collect() == []
