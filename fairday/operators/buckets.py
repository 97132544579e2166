"""Partition narrow rows into bounded-size buckets for vectorised processing.

Shuffled individually, narrow rows take several times the space of their table and longer to sort than to process.
This module shuffles them as compressed columnar batches instead.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET_ROWS = 500_000

BucketFunction = Callable[[pa.Table], pa.Table]
Partitioner = Callable[[pa.Table], tuple[pa.Table, np.ndarray]]


def apply_per_bucket(
    rows: DataFrame,
    buckets: int,
    partitioner: Partitioner,
    func: BucketFunction,
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each bucket. ``partitioner`` maps a batch to the rows to shuffle and their bucket IDs."""

    def serialise_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table, bucket_ids = partitioner(pa.Table.from_batches(batches))
        order = np.argsort(bucket_ids, kind="stable")
        table, chunks = table.take(order), []
        unique_ids, offsets, sizes = np.unique(
            bucket_ids[order], return_index=True, return_counts=True
        )
        for offset, size in zip(offsets, sizes, strict=True):
            sink = pa.BufferOutputStream()
            pq.write_table(
                table.slice(offset, size),
                sink,
                compression="zstd",
                write_statistics=False,
            )
            chunks.append(sink.getvalue().to_pybytes())
        return pa.record_batch(
            {
                "bucket": pa.array(unique_ids, pa.int32()),
                "piece": pa.array(chunks, pa.binary()),
            }
        )

    def serialise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            buffer.append(batch)
            if sum(map(len, buffer)) >= BUCKET_ROWS:
                yield serialise_batches(buffer)
                buffer = []
        if buffer:
            yield serialise_batches(buffer)

    def process_bucket(bucket: pa.Table) -> pa.Table:
        tables = (
            pq.ParquetFile(chunk.as_buffer()).read(use_threads=False)
            for chunk in bucket["piece"]
        )
        return func(pa.concat_tables(tables).combine_chunks())

    shuffled_df = rows.mapInArrow(
        serialise_partition, "bucket int, piece binary"
    ).repartitionById(buckets, "bucket")
    return shuffled_df.groupBy("bucket").applyInArrow(process_bucket, schema)


def apply_to_groups(
    rows: DataFrame,
    size: int,
    key: Column | str,
    func: BucketFunction,
    schema: StructType | str,
) -> DataFrame:
    """Hash-partition ``rows`` by ``key`` and apply ``func`` to each bucket.

    ``size`` is the row count. Each call receives several complete groups, with rows in no particular order.
    """
    buckets = max(
        rows.sparkSession.sparkContext.defaultParallelism, math.ceil(size / BUCKET_ROWS)
    )
    bucketed_df = rows.withColumn("_bucket", F.pmod(F.hash(key), F.lit(buckets)))

    def extract_bucket_ids(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
        return table.drop_columns("_bucket"), table["_bucket"].to_numpy()

    return apply_per_bucket(bucketed_df, buckets, extract_bucket_ids, func, schema)
