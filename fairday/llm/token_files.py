"""Store a corpus as a single stream of token ids in patched frame-of-reference (PFOR) blocks.

A token directory contains two datasets. ``segments`` has one file per document id range. Each record holds
consecutive documents: their ids, token counts, encoded blocks and block offset index. ``shards`` holds
each file's starting offset in the stream and is written last. Parquet is only an uncompressed container,
used so that Spark commits records exactly once on any file system, regardless of task retries.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairday.llm.batches import (
    Batches,
    to_list_array,
    to_binary_array,
    sizes_to_offsets,
)
from fairday.llm.frames import select_id_and_text
from fairday.llm.pfor import decode, encode
from fairday.llm.tokenizing import (
    TokenizerSettings,
    encode_batches,
    broadcast_tokenizer,
)
from fairday.operators.reshape import summarise
from fairday.session import broadcast_if_small

_SEGMENT_SCHEMA = """
    start_in_shard long, n_tokens long, doc_ids array<long>, doc_tokens array<long>,
    block_starts array<long>, blocks binary"""
_SHARD_SCHEMA = "shard int, shard_start long"


def _encode_segments(
    batches: Batches, tokenizer: Broadcast, percentile: float
) -> Batches:
    tokens_written = 0
    for batch in encode_batches(batches, tokenizer):
        blocks, block_starts = encode(batch.ids, percentile)
        list_columns = {
            "doc_ids": batch.doc_ids,
            "doc_tokens": np.diff(batch.offsets),
            "block_starts": block_starts,
        }
        yield pa.record_batch(
            {
                "start_in_shard": [tokens_written],
                "n_tokens": [len(batch.ids)],
                **{
                    name: to_list_array(values, [len(values)])
                    for name, values in list_columns.items()
                },
                "blocks": [blocks.tobytes()],
            }
        )
        tokens_written += len(batch.ids)


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenization: TokenizerSettings = TokenizerSettings(),
    percentile: float = 0.9,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize documents and write the token ids to a new directory, in ascending document id order.

    ``percentile`` is the fraction of a block's ids that fit its bit width; the rest are stored as exceptions.
    Null or empty text produces only the end-of-document token. Null ids sort first. Rows with duplicate ids
    are all written, in an order determined only by their text. Other columns are ignored. Empty input
    produces a directory with no documents. Writing to an existing token directory raises an error.
    """
    if not 0 < percentile <= 1:
        raise ValueError(f"percentile must be above 0 and at most 1, not {percentile}")
    spark = documents.sparkSession
    df = select_id_and_text(documents, id_column, text_column)
    # Use the input partition id as the last range key so that even identical rows can be split across tasks.
    df = df.withColumns(
        {"content": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sorted_df = df.repartitionByRange(
        "doc_id", "content", "origin"
    ).sortWithinPartitions("doc_id", "content")
    to_segments = partial(
        _encode_segments,
        tokenizer=broadcast_tokenizer(spark, tokenization),
        percentile=percentile,
    )
    segments = sorted_df.mapInArrow(to_segments, _SEGMENT_SCHEMA).withColumn(
        "shard", F.spark_partition_id()
    )
    segments.write.option("parquet.enable.dictionary", False).parquet(
        f"{path}/segments", compression="none"
    )

    shard_sizes = summarise(
        _read_segments(spark, path), ["shard"], size=F.sum("n_tokens")
    )
    # The unpartitioned window only processes one row per file.
    running_total = F.sum("size").over(Window.orderBy("shard"))
    shard_sizes.select(
        "shard", (running_total - F.col("size")).alias("shard_start")
    ).write.parquet(f"{path}/shards")


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_SEGMENT_SCHEMA}, shard int").parquet(
        f"{path}/segments"
    )


def _read_segments_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    shards = broadcast_if_small(
        spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards"), F.lit(32)
    )
    segments = _read_segments(spark, path).join(shards, "shard")
    return segments.withColumn("start", F.col("shard_start") + F.col("start_in_shard"))


def _iter_segments(batches: Batches) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _decode_segment(segment: pa.StructScalar, start: int, stop: int) -> np.ndarray:
    blocks = np.frombuffer(segment["blocks"].as_buffer(), np.uint8)
    return decode(blocks, segment["block_starts"].values.to_numpy(), start, stop)


def _decode_documents(batches: Batches) -> Batches:
    for segment in _iter_segments(batches):
        offsets = sizes_to_offsets(segment["doc_tokens"].values.to_numpy())
        yield pa.record_batch(
            {
                "doc_id": segment["doc_ids"].values,
                "start": segment["start"].as_py() + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": to_binary_array(
                    _decode_segment(segment, 0, offsets[-1]), offsets
                ).cast(pa.binary()),
            }
        )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` stream offset, ``n_tokens`` and little-endian uint32 ``token_ids``."""
    segments = _read_segments_with_offsets(spark, path)
    return segments.mapInArrow(
        _decode_documents, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read stream offsets ``[start, stop)``, returning ``start`` and ``token_ids`` for each overlapping segment."""

    def decode_overlap(batches: Batches) -> Batches:
        for segment in _iter_segments(batches):
            segment_start = segment["start"].as_py()
            n_tokens = segment["n_tokens"].as_py()
            ids = _decode_segment(
                segment,
                max(start - segment_start, 0),
                min(stop - segment_start, n_tokens),
            )
            yield pa.record_batch(
                {"start": [max(start, segment_start)], "token_ids": [ids.tobytes()]}
            )

    overlaps_range = F.greatest("start", F.lit(start)) < F.least(
        F.col("start") + F.col("n_tokens"), F.lit(stop)
    )
    segments = _read_segments_with_offsets(spark, path).filter(overlaps_range)
    # Filter on the shard range so that predicate pushdown skips the blocks in all other files.
    shard_filter = F.col("shard").between(
        *segments.agg(F.min("shard"), F.max("shard")).first()
    )
    return segments.filter(shard_filter).mapInArrow(
        decode_overlap, "start long, token_ids binary"
    )
