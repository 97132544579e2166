"""Base class for streaming jobs that process incoming files or backfill from a stored table."""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fairday.session import allow_duplicate_json_keys
from fairday.sources.commits import CommitFolder
from fairday.sources.tables import SCHEMAS


class StreamJob(ABC):
    """A job that processes one input table in micro-batches and writes its results under ``output``."""

    source: str

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent for a given ``batch_id``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the latest batch."""

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Let AQE coalesce cached plans, or a small batch keeps every shuffle partition and writes a file for each.
        batch_df.sparkSession.conf.set(
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
        )
        self.process(batch_df, batch_id)

    def start(
        self,
        input_path: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Stream the Parquet files in ``input_path``, triggering every ``interval``.

        Without an interval, process all available files and then stop.
        """
        allow_duplicate_json_keys(self.spark)
        reader = self.spark.readStream.schema(SCHEMAS[self.source])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = reader.parquet(input_path).writeStream.foreachBatch(self._take_batch)
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.output}/checkpoint").start()

    def catch_up(
        self, input_path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Process the files that arrived since the last run, and return the result."""
        self.start(input_path, files_per_batch).awaitTermination()
        return self.result()

    def backfill(self, path: str, num_batches: int = 3) -> DataFrame:
        """Stream a stored table in about ``num_batches`` micro-batches, resuming from any existing checkpoint.

        A table with fewer files than that is first split into smaller files in a staging commit that later calls reuse.
        """
        reader = self.spark.read.schema(SCHEMAS[self.source])
        source_df = reader.parquet(path)
        staging = CommitFolder(self.spark, f"{self.output}/backfill")
        if not staging.exists() and len(source_df.inputFiles()) < num_batches:
            num_files = num_batches * math.ceil(
                self.spark.sparkContext.defaultParallelism / 2
            )
            with staging.committing(0, since=0) as target:
                source_df.write.option(
                    "maxRecordsPerFile", math.ceil(source_df.count() / num_files)
                ).parquet(target.path)
        input_path = commit.path if (commit := staging.newest()) else path
        return self.catch_up(
            input_path,
            math.ceil(len(reader.parquet(input_path).inputFiles()) / num_batches),
        )
