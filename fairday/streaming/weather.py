"""Streaming jobs that incrementally maintain daily weather rollups and forecast features."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairday.config import DAY_KEY, MEASURES
from fairday.operators import features, rollup
from fairday.operators.reshape import keep_last, summarise
from fairday.session import cached, run_concurrently
from fairday.sources.commits import KeyedTable, RangePartitioning
from fairday.streaming.base import StreamJob

_DAYS_PER_PARTITION = 256
_CITY_PARTITIONS = 16
_CITY_HASH_BUCKETS = 2**20


class DailyRollup(StreamJob):
    """Maintain the latest valid rollup for each day, handling late, duplicate and revised hourly records.

    State is kept only for fetched days with missing hours, and is evicted once the day is complete.
    """

    source = "hourly_weather"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._days = KeyedTable(spark, f"{output}/days", rollup.newest_fetch)
        date_partitioning = RangePartitioning(
            F.unix_date("obs_date"), _DAYS_PER_PARTITION
        )
        self.waiting = KeyedTable(
            spark,
            f"{output}/incomplete_days",
            rollup.merge_hour_slots,
            date_partitioning,
            gone=rollup.has_all_hours(),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        join_keys = list(rollup.FETCHED_DAY_KEY)
        is_incomplete = ~rollup.has_all_hours()
        with cached(
            rollup.pivot_hours(batch.filter(rollup.DAYTIME.covers()))
        ) as incoming:
            slots, state_updates = incoming, incoming.filter(is_incomplete)
            if batch_id > 0:
                stored = self.waiting.changes_near(incoming, batch_id).join(
                    incoming, join_keys, "left_semi"
                )
                slots = rollup.merge_hour_slots(incoming.unionByName(stored))
                state_updates = state_updates.unionByName(
                    incoming.filter(~is_incomplete).join(stored, join_keys, "left_semi")
                )
            days = rollup.valid_days(rollup.validate_days(slots))
            upserts = [
                partial(self._days.upsert, days, batch_id),
                partial(self.waiting.upsert, state_updates, batch_id),
            ]
            run_concurrently(self.spark, upserts)

    def result(self) -> DataFrame:
        return self._days.read()


class LatestFeatures(StreamJob):
    """Maintain forecast features for each city, handling out-of-order daily records.

    The latest three days per city are kept in state.
    """

    source = "daily_weather"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._current = partial(keep_last, keys=["city"], order=["days_seen"])
        city_partitioning = RangePartitioning(
            F.pmod(F.xxhash64("city"), F.lit(_CITY_HASH_BUCKETS)),
            _CITY_HASH_BUCKETS // _CITY_PARTITIONS,
        )
        self._features = KeyedTable(
            spark, f"{output}/features", self._current, city_partitioning
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        days = batch.select(*DAY_KEY, *MEASURES)
        with cached(summarise(batch, ["city"], days_seen=F.count("*"))) as counts:
            if batch_id > 0:
                stored = self._features.changes_near(counts, batch_id).select(
                    "city", "days_seen", "newest"
                )
                previous_state = self._current(stored.join(counts, "city", "left_semi"))
                days = days.unionByName(
                    previous_state.select("city", F.inline("newest"))
                )
                counts = summarise(
                    counts.unionByName(previous_state.drop("newest")),
                    ["city"],
                    days_seen=F.sum("days_seen"),
                )
            latest_days_agg = F.collect_list(F.struct("obs_date", *MEASURES))
            history = features.build_latest_history(
                features.get_latest_days(days), newest=latest_days_agg
            )
            self._features.upsert(
                features.with_inputs(history).join(counts, "city"), batch_id
            )

    def result(self) -> DataFrame:
        feature_columns = features.measure_columns(*features.SPEC.suffixes)
        return self._features.read().select(
            "city", "days_seen", "obs_date", "ready", *feature_columns
        )
