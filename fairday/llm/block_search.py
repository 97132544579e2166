"""Exact top-k search by inner product, with block-at-a-time pruning.

Rows with consecutive ids form a block, which stores their term weights (its forward index) and the
maximum and minimum weight of every term. A query scores blocks in descending order of their score
upper bound, and stops once the bound falls below its k-th best score.

Blocks are partitioned into shards and queries into batches. Each task searches one shard for one batch
and emits only its top k rows per query for the final merge.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairday.llm.batches import (
    Batches,
    to_list_array,
    to_padded_matrix,
    list_sizes,
    list_values,
)
from fairday.llm.frames import explode_salts, hash_salt
from fairday.operators.ordering import top
from fairday.operators.reshape import summarise, with_expensive_columns
from fairday.session import materialize, get_shuffle_partitions

BLOCK_SCHEMA = "ids array<long>, forward array<array<long>>, maxima array<long>, minima array<long>"

# Inner products of vectors below this squared norm cannot overflow 64 bits.
_MAX_SQUARED_NORM = 9e18
_QUERY_BATCH_SIZE = 512
_ROUND_GROWTH_FACTOR = 3


@dataclass(frozen=True)
class TilingSettings:
    """Controls the amount of data per task. Does not affect the result."""

    blocks_per_shard: int = 1024
    queries_per_batch: int = 16_384


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null and non-finite components become null."""
    return F.transform(
        vector, lambda x: F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale))
    )


def _select_valid_vectors(
    vectors: DataFrame, id_column: str, weights_column: str
) -> DataFrame:
    """Select ``id`` and ``weights`` of valid rows. A null weight makes the squared norm null, dropping the row."""
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(weights_column).alias("given")
    )
    rows = with_expensive_columns(
        rows, weights=F.col("given").cast("array<long>")
    ).drop("given")
    squared_norm = F.aggregate(
        "weights", F.lit(0.0), lambda acc, weight: acc + weight.cast("double") * weight
    )
    return rows.filter(F.isnotnull("id") & (squared_norm < _MAX_SQUARED_NORM))


def _build_blocks(batches: Batches, block_size: int) -> Batches:
    for batch in batches:
        weights = to_padded_matrix(batch["weights"])
        starts = np.arange(0, len(batch), block_size)
        sizes = np.diff(starts, append=len(batch))
        widths = np.full(len(starts), weights.shape[1])
        yield pa.record_batch(
            {
                "ids": to_list_array(batch["id"], sizes),
                "forward": to_list_array(batch["weights"], sizes),
                "maxima": to_list_array(
                    np.maximum.reduceat(weights, starts).ravel(), widths
                ),
                "minima": to_list_array(
                    np.minimum.reduceat(weights, starts).ravel(), widths
                ),
            }
        )


def build_index(
    vectors: DataFrame, id_column: str, weights_column: str, block_size: int = 16
) -> DataFrame:
    """Build an index with one row per block of consecutive ids. It can be persisted and reused across searches.

    Weights are integers, and shorter vectors are treated as zero-padded. A row is skipped if its id,
    its vector or any weight is null, or if its norm is so large that a score could overflow 64 bits.
    Duplicate rows are indexed separately. Other columns are ignored.
    """
    rows = _select_valid_vectors(vectors, id_column, weights_column).withColumn(
        "origin", F.spark_partition_id()
    )
    sorted_rows = rows.repartitionByRange("id", "origin").sortWithinPartitions("id")
    return sorted_rows.mapInArrow(
        partial(_build_blocks, block_size=block_size), BLOCK_SCHEMA
    )


class Shard:
    """One task's blocks as NumPy arrays, with every block padded to the same number of rows."""

    def __init__(self, blocks: pa.Table, width: int):
        sizes = list_sizes(blocks["ids"])
        self.filled = np.arange(sizes.max()) < sizes[:, None]
        self.ids = np.zeros(self.filled.shape, np.int64)
        self.ids[self.filled] = list_values(blocks["ids"])
        self.forward = np.zeros((*self.filled.shape, width), np.int64)
        self.forward[self.filled] = to_padded_matrix(
            pc.list_flatten(blocks["forward"]), width
        )
        self.maxima, self.minima = (
            to_padded_matrix(blocks[name], width).astype(float)
            for name in ("maxima", "minima")
        )
        self.blocks_scored = 0

    def search(
        self, query_ids: np.ndarray, weights: np.ndarray, k: int, skip_own_id: bool
    ) -> pa.Table:
        """Return the top ``k`` rows per query. Blocks are scored in growing rounds, vectorized across queries."""
        max_abs_score = float(np.abs(weights).sum(axis=1).max()) * float(
            np.abs(self.forward).max(initial=0)
        )
        # Doubles multiply fastest and are exact below 2^53. The bounds include a margin for rounding error above that.
        exact_dtype = float if max_abs_score < 2**53 else np.int64
        weights = weights.astype(exact_dtype)
        forward = self.forward.astype(exact_dtype)
        bounds = (
            np.maximum(weights, 0) @ self.maxima.T
            + np.minimum(weights, 0) @ self.minima.T
            + max_abs_score * 2**-40
        )
        block_order = np.argsort(-bounds, axis=1)
        bounds = np.take_along_axis(bounds, block_order, axis=1)

        kth_score = np.full(len(weights), np.iinfo(np.int64).min)
        hit_query, hit_id, hit_score = np.empty((3, 0), np.int64)
        start, round_size = 0, 1
        while (
            is_candidate := bounds[:, start : start + round_size] >= kth_score[:, None]
        ).any():
            query, offset = np.nonzero(is_candidate)
            block = block_order[query, start + offset]
            scores = self._score(weights, forward, query, block)
            pair, row = np.nonzero(
                self.filled[block] & (scores >= kth_score[query, None])
            )
            hits = np.hstack(
                [
                    [hit_query, hit_id, hit_score],
                    [query[pair], self.ids[block[pair], row], scores[pair, row]],
                ]
            )
            hit_query, hit_id, hit_score = hits = (
                hits[:, hits[1] != query_ids[hits[0]]] if skip_own_id else hits
            )
            hit_query, hit_id, hit_score = hits = hits[
                :, np.lexsort((hit_id, -hit_score, hit_query))
            ]
            rank = np.arange(len(hit_query)) - np.searchsorted(hit_query, hit_query) + 1
            kth_score[hit_query[rank == k]] = hit_score[rank == k]
            hit_query, hit_id, hit_score = hits[:, rank <= k]
            start = start + round_size
            round_size = round_size * _ROUND_GROWTH_FACTOR
        return pa.table(
            {"query_id": query_ids[hit_query], "vec_id": hit_id, "score": hit_score}
        )

    def _score(
        self,
        weights: np.ndarray,
        forward: np.ndarray,
        query: np.ndarray,
        block: np.ndarray,
    ) -> np.ndarray:
        """Score all rows of ``block[i]`` against ``query[i]``, using one matrix multiplication per block."""
        self.blocks_scored += len(block)
        scores = np.empty((len(block), forward.shape[1]), np.int64)
        by_block = np.argsort(block)
        for pairs in np.split(by_block, np.flatnonzero(np.diff(block[by_block])) + 1):
            scores[pairs] = weights[query[pairs]] @ forward[block[pairs[0]]].T
        return scores


def _search_tile(
    blocks: pa.Table, queries: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    if not len(blocks) or not len(queries):
        return pa.table(
            {name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")}
        )
    width = max(
        list_sizes(blocks["maxima"]).max(), list_sizes(queries["weights"]).max()
    )
    shard = Shard(blocks, width)
    return pa.concat_tables(
        shard.search(
            batch["id"].to_numpy(),
            to_padded_matrix(batch["weights"], width),
            k,
            skip_own_id,
        )
        for batch in queries.to_batches(_QUERY_BATCH_SIZE)
    )


def search_top_k(
    index: DataFrame,
    queries: DataFrame,
    id_column: str,
    weights_column: str,
    k: int = 10,
    skip_own_id: bool = False,
    tiling: TilingSettings = TilingSettings(),
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` top-scoring rows per query.

    Ties are broken by ascending id. With ``skip_own_id``, rows with the query's id are excluded. Queries
    are validated the same way as indexed rows and deduplicated by id, keeping the lexicographically
    smallest vector. The result is empty if the index or the query set is empty.
    """
    blocks = materialize(index.withColumn("number", F.monotonically_increasing_id()))
    query_df = materialize(
        summarise(
            _select_valid_vectors(queries, id_column, weights_column),
            ["id"],
            weights=F.min("weights"),
        )
    )
    num_shards = F.lit(max(1, math.ceil(blocks.count() / tiling.blocks_per_shard)))
    num_batches = F.lit(max(1, math.ceil(query_df.count() / tiling.queries_per_batch)))
    blocks = blocks.withColumn("shard", hash_salt("number", num_shards)).withColumn(
        "batch", explode_salts(num_batches)
    )
    query_df = query_df.withColumn("batch", hash_salt("id", num_batches)).withColumn(
        "shard", explode_salts(num_shards)
    )

    num_partitions = get_shuffle_partitions(index.sparkSession)
    blocks, query_df = (
        df.repartition(num_partitions, "shard", "batch").groupBy("shard", "batch")
        for df in (blocks, query_df)
    )
    hits = blocks.cogroup(query_df).applyInArrow(
        lambda left, right: _search_tile(left, right, k, skip_own_id),
        "query_id long, vec_id long, score long",
    )
    return top(hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank").select(
        "query_id", "rank", "vec_id", "score"
    )
