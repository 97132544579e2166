import math
from operator import mul

import duckdb
import numpy as np
from comparing import diff_dataframes
from corpus_rows import with_conflicting_columns
from pyspark.sql import functions as F

from fairday.llm import queries
from fairday.llm.block_search import (
    Shard,
    TilingSettings,
    build_index,
    quantize,
    search_top_k,
)

VECTOR_SCHEMA = "id long, weights array<long>"


def make_vector_df(make, rows: list[tuple]):
    return make(
        VECTOR_SCHEMA, [{"id": row_id, "weights": weights} for row_id, weights in rows]
    )


def brute_force_top_k(
    rows: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        top_k = sorted(
            (-sum(map(mul, query, weights)), row_id)
            for row_id, weights in rows
            if row_id != query_id
        )[:k]
        results += [
            (query_id, rank, row_id, -neg_score)
            for rank, (neg_score, row_id) in enumerate(top_k, start=1)
        ]
    return sorted(results)


def test_query_matches_reference_sql(spark, tables):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{tables}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(queries.BEST_INNER_PRODUCTS_SQL).to_arrow_table()
    assert (
        diff_dataframes(queries.best_inner_products(spark, tables).toArrow(), expected)
        == []
    )


def test_handles_ties_duplicates_and_mixed_dimensions_across_tiles(make):
    rng = np.random.default_rng(0)
    rows = [
        (row_id, rng.integers(-2, 3, rng.integers(5)).tolist())
        for row_id in range(-50, 250)
    ]
    rows += rows[:20] + [
        (300, [2**30 - 1, 2**30 - 3]),
        (301, [2**30 - 2, 2**30 - 2]),
        (302, [2**30 - 3, 2**30]),
    ]
    query_rows = rows[:300:7] + rows[-1:]
    index = build_index(
        with_conflicting_columns(make_vector_df(make, rows)),
        "id",
        "weights",
        block_size=4,
    )
    result = search_top_k(
        index,
        make_vector_df(make, query_rows + query_rows[:2]),
        "id",
        "weights",
        6,
        True,
        TilingSettings(20, 15),
    )
    assert sorted(map(tuple, result.collect())) == brute_force_top_k(
        rows, query_rows, 6
    )


def test_prunes_blocks_by_score_upper_bound(make):
    rng = np.random.default_rng(1)
    weights = 100 * np.repeat(np.eye(20, dtype=int), 80, axis=0) + rng.integers(
        -5, 6, (1600, 20)
    )
    rows = list(enumerate(weights.tolist()))
    blocks = build_index(make_vector_df(make, rows), "id", "weights").toArrow()
    shard = Shard(blocks, 20)
    hits = shard.search(np.arange(0, 1600, 80), weights[::80], 10, True).to_pylist()
    assert [tuple(hit.values()) for hit in hits] == [
        (q, v, s) for q, _, v, s in brute_force_top_k(rows, rows[::80], 10)
    ]
    assert shard.blocks_scored < 0.1 * 20 * len(blocks)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(make):
    vectors = [
        [0.5, -0.0001],
        [1.0, 1.0],
        None,
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1e30, 0.0],
        [],
    ]
    rows = [{"id": i, "x": vector} for i, vector in enumerate(vectors)] + [
        {"id": None, "x": [1.0, 1.0]}
    ]
    df = make("id long, x array<float>", rows).withColumn(
        "weights", quantize(F.col("x"), 1024)
    )
    result = search_top_k(
        build_index(df, "id", "weights"), df, "id", "weights", skip_own_id=True
    )
    valid_rows = [(0, [512, -1]), (1, [1024, 1024]), (7, [])]
    assert sorted(map(tuple, result.collect())) == brute_force_top_k(
        valid_rows, valid_rows, 10
    )


def test_empty_index_or_query_set_returns_no_rows(make):
    non_empty_df = make_vector_df(make, [(1, [1])])
    empty_df = make_vector_df(make, [])
    assert (
        search_top_k(
            build_index(empty_df, "id", "weights"), non_empty_df, "id", "weights"
        ).collect()
        == []
    )
    assert (
        search_top_k(
            build_index(non_empty_df, "id", "weights"), empty_df, "id", "weights"
        ).collect()
        == []
    )
