"""Streaming jobs that incrementally maintain metrics and lookup tables from logs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairday.config import CALENDAR, CATEGORIES, Calendar
from fairday.functions.text import is_blank
from fairday.jobs.monitoring import LiveMonitor, select_measure_rows
from fairday.models.classifier import Classifier
from fairday.operators import access_log, live_drift, prediction_log, shared_plans
from fairday.operators.reshape import Keys, summarise
from fairday.session import cached, run_concurrently
from fairday.sources.commits import KeyedTable, RangePartitioning, Table
from fairday.streaming.base import StreamJob

_WEEK_SECONDS = 7 * 86_400


def _sum_counters(counters: DataFrame, keys: Keys) -> DataFrame:
    return summarise(
        counters,
        keys,
        **{name: F.sum(name) for name in counters.columns if name not in keys},
    )


class DailyUsage(StreamJob):
    """Aggregate call counts, category counts and confidence by day and kind.

    Non-blank lines without a parseable timestamp are quarantined.
    """

    source = "prediction_log"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._usage = KeyedTable(
            spark,
            f"{output}/daily_usage",
            partial(_sum_counters, keys=["log_date", "kind"]),
        )
        self._quarantine = Table(spark, f"{output}/unusable_lines")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        missing_timestamp = F.col("logged_at").isNull()
        reason = (
            F.when(F.col("is_entry"), "no_time").otherwise("broken").alias("reason")
        )
        required_columns = [
            "line_id",
            "logged_at",
            "kind",
            "category",
            "confidence",
            "is_entry",
        ]
        invalid_line = F.when(missing_timestamp, F.col("line")).alias("line")
        with cached(
            prediction_log.parse(batch).select(*required_columns, invalid_line)
        ) as parsed:
            usage = prediction_log.daily_usage(parsed.filter(~missing_timestamp))
            invalid_rows = parsed.filter(~is_blank(F.col("line"))).select(
                "line_id", "line", reason
            )
            run_concurrently(
                self.spark,
                [
                    partial(self._usage.upsert, usage, batch_id),
                    partial(self._quarantine.append, invalid_rows, batch_id),
                ],
            )

    def result(self) -> DataFrame:
        avg_confidence = F.try_divide("confidence_sum", "confidence_count").alias(
            "avg_confidence"
        )
        return self._usage.read().select(
            "log_date", "kind", "entries", *CATEGORIES, avg_confidence
        )


class LiveDrift(StreamJob):
    """Recompute the drift report over the most recent calls after each micro-batch.

    If a classifier is provided, the report also covers drift in its recommendations.
    """

    source = "prediction_log"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        days: DataFrame,
        calendar: Calendar = CALENDAR,
        classifier: Classifier | None = None,
    ):
        super().__init__(spark, output)
        self._monitor = LiveMonitor(days, classifier, calendar)
        self._window = Table(spark, f"{output}/newest_calls")
        self._reports = Table(spark, f"{output}/live_drift_report", "json")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        calls = live_drift.live_calls(prediction_log.parse(batch))
        calls = calls.unionByName(self._window.read(before=batch_id, like=calls))
        self._window.replace(
            prediction_log.newest(calls, live_drift.LIVE_WINDOW_SIZE), batch_id
        )
        self._reports.replace(self._monitor.report(self._window.read()), batch_id)

    def result(self) -> DataFrame:
        return select_measure_rows(self._reports.read())


class RateWindows(StreamJob):
    """Count calls per client, endpoint and minute.

    Request IDs are persisted to disk, partitioned by week, to deduplicate redelivered records.
    """

    source = "access_log"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        quotas: access_log.Quotas = access_log.QUOTAS,
    ):
        super().__init__(spark, output)
        self._quotas = quotas
        weekly_partitioning = RangePartitioning(
            F.unix_seconds("logged_at"), _WEEK_SECONDS
        )
        self._seen = KeyedTable(
            spark, f"{output}/counted_calls", lambda df: df, weekly_partitioning
        )
        self._counters = KeyedTable(
            spark,
            f"{output}/counters",
            partial(_sum_counters, keys=access_log.COUNTER_KEY),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        calls = access_log.metered_calls(batch, self._quotas)
        if batch_id > 0:
            calls = calls.join(
                self._seen.changes_near(batch, batch_id), "request_id", "left_anti"
            )
        with cached(calls) as new_calls:
            counts = new_calls.select(
                *access_log.COUNTER_KEY, F.lit(1).cast("bigint").alias("calls")
            )
            request_ids = new_calls.select("request_id", "logged_at")
            run_concurrently(
                self.spark,
                [
                    partial(self._counters.upsert, counts, batch_id),
                    partial(self._seen.upsert, request_ids, batch_id),
                ],
            )

    def result(self) -> DataFrame:
        return access_log.window_usage(self._counters.read(), self._quotas)


class SharedPlanLookup(StreamJob):
    """Maintain the latest version of each shared plan. Non-blank lines without a plan ID are quarantined."""

    source = "shared_plans"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._plans = KeyedTable(spark, f"{output}/latest_plans", shared_plans.latest)
        self._quarantine = Table(spark, f"{output}/unusable_lines")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        invalid_line = F.when(F.col("plan_id").isNull(), F.col("line"))
        with cached(
            shared_plans.parse(batch).withColumn("line", invalid_line)
        ) as plan_updates:
            invalid_rows = plan_updates.filter(~is_blank(F.col("line"))).select(
                "line_id", "line"
            )
            run_concurrently(
                self.spark,
                [
                    partial(self._plans.upsert, plan_updates.drop("line"), batch_id),
                    partial(self._quarantine.append, invalid_rows, batch_id),
                ],
            )

    def result(self) -> DataFrame:
        return self._plans.read()
