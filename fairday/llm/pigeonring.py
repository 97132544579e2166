"""Exact Hamming distance search over 64-bit fingerprints using the pigeonring principle (Qin and Xiao, 2018).

Split the bits into m segments arranged in a ring. If two fingerprints differ in at most d bits, there is
a starting segment from which every chain of l consecutive segments has at most l * d / m differing bits.
Chains with a zero threshold form the bucket key, longer chains prune the candidate pairs within a bucket,
and only the remaining candidates get the full Hamming distance check.

Fingerprints in a bucket can differ only outside the key bits, so oversized buckets are split with a new
ring over the remaining bits rather than truncated.
"""

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairday.llm.batches import Batches, list_sizes, list_values, runs
from fairday.llm.components import union_components
from fairday.operators.reshape import summarise
from fairday.session import materialize

_FINGERPRINT_BATCH_SIZE = 2**16


class RingStart(NamedTuple):
    """Bit masks for one starting position in a ring: the bits that must match, and the bits of each longer chain."""

    key_mask: int
    chain_masks: list[int]


def chain_thresholds(max_distance: int) -> list[int]:
    """Return the maximum Hamming distance for chains of 1, 2, ... segments. The last chain is the whole ring."""
    num_segments = 2 * max_distance + 1
    return [
        length * max_distance // num_segments for length in range(1, num_segments + 1)
    ]


def ring_starts(equal_mask: int, max_distance: int) -> list[RingStart]:
    """Return the masks for every starting position of a ring over the bits outside ``equal_mask``."""
    thresholds = chain_thresholds(max_distance)
    free_bits = [1 << bit for bit in range(64) if not equal_mask >> bit & 1]
    segment_bounds = [
        len(free_bits) * index // len(thresholds)
        for index in range(len(thresholds) + 1)
    ]
    segment_masks = [
        sum(free_bits[begin:end])
        for begin, end in zip(segment_bounds, segment_bounds[1:])
    ] * 2
    num_key_segments = thresholds.count(0)
    return [
        RingStart(
            equal_mask | sum(segment_masks[start : start + num_key_segments]),
            [
                sum(segment_masks[start : start + length])
                for length in range(num_key_segments + 1, len(thresholds))
            ],
        )
        for start in range(len(thresholds))
    ]


def _find_bucket_edges(
    batches: Batches, chain_masks: np.ndarray, max_distance: int
) -> Batches:
    thresholds = [
        threshold for threshold in chain_thresholds(max_distance)[:-1] if threshold
    ]
    for batch in batches:
        for chunk in runs(list_sizes(batch["members"]), _FINGERPRINT_BATCH_SIZE):
            sizes = list_sizes(batch["members"][chunk])
            members = list_values(batch["members"][chunk])
            bits = members.view(np.uint64)
            start_ids = np.repeat(batch["start"][chunk].to_numpy(), sizes)
            bucket_end = np.repeat(np.cumsum(sizes), sizes)
            roots = np.arange(len(members))
            indices = np.arange(len(members))
            for offset in range(1, sizes.max()):
                left = indices = indices[indices + offset < bucket_end[indices]]
                diff_bits = bits[left] ^ bits[left + offset]
                for chain, threshold in enumerate(thresholds):
                    is_candidate = (
                        np.bitwise_count(
                            diff_bits & chain_masks[start_ids[left], chain]
                        )
                        <= threshold
                    )
                    left = left[is_candidate]
                    diff_bits = diff_bits[is_candidate]
                left = left[np.bitwise_count(diff_bits) <= max_distance]
                union_components(roots, left, left + offset)
            is_non_root = members != members[roots]
            yield pa.record_batch(
                {"left": members[is_non_root], "right": members[roots[is_non_root]]}
            )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return edges ``left``, ``right`` that form the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must have distinct values in its ``fingerprint`` column, and is scanned more than once.
    Each bucket emits fewer edges than it has members, no matter how many of them are neighbours.
    """
    num_segments = len(chain_thresholds(max_distance))
    bucket_columns = ["start", "key"]
    starts, first_child = ring_starts(0, max_distance), F.lit(0)
    bucketed_df, leaf_dfs = fingerprints, []
    while True:
        key_mask = F.lit(
            np.array([start.key_mask for start in starts], np.uint64).view(np.int64)
        )[F.col("start")]
        bucketed_df = bucketed_df.select(
            "fingerprint",
            F.explode(F.sequence(first_child, first_child + num_segments - 1)).alias(
                "start"
            ),
        )
        bucketed_df = bucketed_df.withColumn(
            "key", F.col("fingerprint").bitwiseAND(key_mask)
        )
        # A ring cannot split a bucket with fewer free bits than segments, but such a bucket is tiny anyway.
        should_split = (F.col("count") > max_bucket_size) & (
            64 - F.bit_count(key_mask) >= num_segments
        )
        oversized_df = materialize(
            bucketed_df.groupBy(*bucket_columns).count().filter(should_split)
        )
        parents = sorted(
            row.start for row in oversized_df.select("start").distinct().collect()
        )
        if not parents:
            break
        leaf_dfs.append(bucketed_df.join(oversized_df, bucket_columns, "left_anti"))
        bucketed_df = bucketed_df.join(oversized_df, bucket_columns, "left_semi")
        child_offsets = np.zeros(len(starts), np.int32)
        for parent in parents:
            child_offsets[parent] = len(starts)
            starts += ring_starts(starts[parent].key_mask, max_distance)
        first_child = F.lit(child_offsets)[F.col("start")]

    bucketed_df = reduce(lambda acc, df: acc.unionByName(df), leaf_dfs, bucketed_df)
    candidate_buckets_df = summarise(
        bucketed_df, bucket_columns, members=F.collect_list("fingerprint")
    ).filter(F.size("members") > 1)
    chain_masks = np.array([start.chain_masks for start in starts], np.uint64)
    find_edges = partial(
        _find_bucket_edges, chain_masks=chain_masks, max_distance=max_distance
    )
    return candidate_buckets_df.mapInArrow(find_edges, "left long, right long")
