"""Mixing sources to target weights by systematic sampling.

Expected copy counts are prefix-summed within each source and shifted by a single random offset. A document
is emitted once for every integer boundary its interval crosses. Documents are ordered by size, so a source's
word count deviates from its target by less than its largest document. Only sizes are sorted, not texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairday.functions.draws import random_key
from fairday.llm.frames import (
    document_key,
    explode_salts,
    join_lookup,
    null_safe_key,
    with_prefix_sums,
    find_duplicate_keys,
    with_occurrence_numbers,
)
from fairday.operators.ordering import with_row_number
from fairday.operators.reshape import record, summarise
from fairday.session import materialize

# Expected copy counts are integer multiples of 1 / _FIXED_POINT_SCALE, so their sums are exact in any order.
_FIXED_POINT_BITS = 24
_FIXED_POINT_SCALE = 2**_FIXED_POINT_BITS


@dataclass(frozen=True)
class MixSettings:
    """The mix targets ``share`` times the corpus word count, with at most ``max_repeats`` copies of any document."""

    share: float = 1.0
    max_repeats: int = 3
    seed: int = 42


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning zero for null."""
    return F.coalesce(
        F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")


def assign_cyclic_weights(
    documents: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``cycle`` round-robin to sources in code point order, nulls last."""
    sources_df = documents.select(
        F.col(source_column).cast("string").alias("source")
    ).distinct()
    ranked_df = with_row_number(sources_df, [], [F.asc_nulls_last("source")], "place")
    weight = F.lit([float(weight) for weight in cycle])[
        ((F.col("place") - 1) % len(cycle)).cast("int")
    ]
    return ranked_df.select("source", weight.alias("weight"))


def _row_key(id_column: str, source_column: str, text_column: str) -> Column:
    return record(
        document=document_key(id_column, text_column),
        source=null_safe_key(source_column),
    ).alias("key")


def _compute_document_sizes(
    documents: DataFrame, key: Column, text_column: str
) -> DataFrame:
    return materialize(
        documents.select(key, word_count(F.col(text_column)).alias("size"))
    )


def _with_targets(sources_df: DataFrame, settings: MixSettings) -> DataFrame:
    """Allocate ``target`` word counts by weight, iteratively redistributing the excess from capped sources."""
    weight = F.col("weight")
    max_words = (F.col("source_size") * settings.max_repeats).cast("double")
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = (weight > 0) & (max_words <= words_per_weight * weight)
        total_words, capped_count, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, max_words)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources_df.withColumn(
                "target", F.least(max_words, words_per_weight * weight)
            )
        words_per_weight = (
            settings.share * total_words - (capped_words or 0)
        ) / uncapped_weight
        prev_capped_count = capped_count


def _sample_copy_counts(
    sizes_df: DataFrame,
    duplicate_keys_df: DataFrame,
    weights: DataFrame,
    settings: MixSettings,
) -> DataFrame:
    """Return each row's ``key``, occurrence number ``use``, ``size`` in words, ``source_size``, ``target`` and ``copies``."""
    numbered_df = with_occurrence_numbers(sizes_df, duplicate_keys_df).withColumn(
        "source", F.col("key.source")
    )
    totals_df = summarise(
        sizes_df,
        [F.col("key.source").alias("source")],
        source_size=F.sum("size"),
        uses=F.count("*"),
    )
    positive_weights_df = weights.filter(F.col("weight") > 0)
    weights = summarise(
        positive_weights_df,
        [null_safe_key("source").alias("source")],
        weight=F.sum("weight"),
    )
    sources_df = _with_targets(
        materialize(totals_df.join(weights, "source", "left").fillna(0, "weight")),
        settings,
    )
    sources_df = sources_df.select(
        F.col("source").alias("key"),
        F.struct("source_size", "target").alias("value"),
        "uses",
    )

    sampling_rate = F.try_divide("goal.target", "goal.source_size")
    expected_df = join_lookup(
        numbered_df, F.col("source"), sources_df, "goal"
    ).withColumns(
        {
            "expected": F.when(
                F.col("size") > 0, F.round(sampling_rate * _FIXED_POINT_SCALE)
            )
            .otherwise(0)
            .cast("long"),
            "turn": random_key("mix order", settings.seed, "key"),
        }
    )
    cumulative_df = with_prefix_sums(
        expected_df, ["source"], ["size", "turn", "use"], "expected"
    )
    interval_end = F.col("expected_so_far") + F.pmod(
        random_key("mix offset", settings.seed, "source"), F.lit(_FIXED_POINT_SCALE)
    )
    copy_count = F.shiftright(interval_end, _FIXED_POINT_BITS) - F.shiftright(
        interval_end - F.col("expected"), _FIXED_POINT_BITS
    )
    return cumulative_df.select(
        "key", "use", "size", "goal.*", copy_count.alias("copies")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Compute how many copies of each document the mix contains.

    Returns one row per input row, with ``doc_id``, ``source``, ``size`` in words, the source's
    ``source_size`` and ``target``, and ``copies``.

    ``weights`` has columns ``source`` and ``weight``; sources without a positive weight get no copies. Null
    is treated as a regular source. A text that is null or has no words gets size zero and no copies. Size
    ties are broken by a seeded hash, so the result is deterministic. Rows with the same id (including null),
    source and text are sampled as separate documents. Other columns are ignored, and empty input produces
    empty output.
    """
    sizes_df = _compute_document_sizes(
        documents, _row_key(id_column, source_column, text_column), text_column
    )
    plan_df = _sample_copy_counts(
        sizes_df, find_duplicate_keys(sizes_df), weights, settings
    ).withColumn("source", F.col("key.source.name"))
    return plan_df.select(
        "key.document.doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_documents(
    documents: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Replicate each row, with all its columns, according to the copy counts from :func:`plan_mix`.

    The single shuffle that joins texts to their counts also distributes them randomly across partitions.
    Each partition is then sorted by a seeded random key to interleave sources and spread out a document's
    copies. Among rows that differ only in non-key columns, any may get one more copy than the rest.
    """
    key = _row_key(id_column, source_column, text_column)
    sizes_df = _compute_document_sizes(documents, key, text_column)
    duplicate_keys_df = find_duplicate_keys(sizes_df)
    counts_df = (
        _sample_copy_counts(sizes_df, duplicate_keys_df, weights, settings)
        .filter(F.col("copies") > 0)
        .select("key", "use", "copies")
    )
    numbered_df = with_occurrence_numbers(
        documents.select(key, F.struct("*").alias("row")), duplicate_keys_df
    )
    replicated_df = numbered_df.join(
        counts_df.hint("shuffle_hash"), ["key", "use"]
    ).withColumn("turn", explode_salts(F.col("copies")))
    return replicated_df.sortWithinPartitions(
        random_key("mix turn", settings.seed, "key", "use", "turn")
    ).select("row.*")
