"""Spark session setup and helpers for shared storage, caching, partitioning and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairday.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"
MAX_CONCURRENT_JOBS = 16
MAX_BROADCAST_BYTES = 64 * 2**20
# Each row group is read by a single task, so small row groups spread a compact table evenly across tasks.
_ROW_GROUP_BYTES = 4 * 2**20

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    ALLOW_DUPLICATE_KEYS_SETTING: "true",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Checkpoints are written and read row by row through this serializer, and Java serialization is slow.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.kryoserializer.buffer.max": "1g",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of each column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("fairday").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value.

    Jobs call this when reading JSON, in case the session was created elsewhere.
    """
    spark.conf.set(ALLOW_DUPLICATE_KEYS_SETTING, "true")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless running in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="fairday-")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder, for jobs with no explicit output folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/fairday/{name}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder so that it survives executor loss."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(frame.sparkSession))
    return frame.checkpoint()


def _write_scratch(frame: DataFrame) -> tuple[DataFrame, Folder]:
    spark = frame.sparkSession
    scratch_folder = Folder(spark, new_run_folder(spark, "scratch"))
    frame.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        scratch_folder.path
    )
    scratch_folder.remove_at_exit()
    return spark.read.schema(frame.schema).parquet(scratch_folder.path), scratch_folder


def store(frame: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write temporary Parquet files that are deleted when the application exits.

    Parquet is much smaller and supports column pruning. Partitioning and ordering are not preserved.
    """
    return _write_scratch(frame)[0]


@contextmanager
def stored(frame: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`store`, but delete the files when the ``with`` block exits."""
    stored_df, scratch_folder = _write_scratch(frame)
    try:
        yield stored_df
    finally:
        scratch_folder.remove()


def broadcast_if_small(df: DataFrame, row_bytes: Column) -> DataFrame:
    """Hint a broadcast join if the measured size of ``df`` is within the limit, otherwise a sort-merge join.

    Use this where Spark's size estimates are unreliable: they ignore the rows generated by an explode.
    """
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if total_bytes <= MAX_BROADCAST_BYTES else df.hint("merge")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return a partition count for small but compute-heavy rows, where a size-based count would be too low."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def ensure_min_partitions(df: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition a scan across all cores if it has fewer partitions than cores, otherwise return it unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *columns)
        if df.rdd.getNumPartitions() < num_cores
        else df
    )


def limit_partitions_to_cores(frame: DataFrame) -> DataFrame:
    """Coalesce to at most one partition per core.

    Use this for small, frequently reused aggregates, whose partition count would otherwise grow with the source table.
    """
    return frame.coalesce(frame.sparkSession.sparkContext.defaultParallelism)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of the ``with`` block. Lost partitions are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Any]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
