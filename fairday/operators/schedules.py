"""Validate plan requests and split their time ranges into slots, using only narrow transformations."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairday.config import CATEGORIES
from fairday.functions.dates import parse_clock_minutes, format_clock_minutes
from fairday.functions.numeric import all_not_null, first_match
from fairday.functions.text import is_blank, trim_white_space
from fairday.operators.reshape import record, with_expensive_columns

# Comma, slash, line feed, ideographic comma, full-width comma and full-width slash.
_WISH_SEPARATORS = "[,/\n、，／]"
_SLOTS_TYPE = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class PlanRules:
    """Request defaults, validation limits and scheduling durations in minutes."""

    default_start: str = "10:00"
    default_end: str = "17:00"
    default_radius_km: float = 3.0
    radius_range_km: tuple[float, float] = (1.0, 20.0)
    stay_minutes: Mapping[str, int] = field(
        default_factory=lambda: {
            "outdoor": 90,
            "indoor": 120,
            "relax": 60,
            "lunch": 60,
            "cafe": 45,
        }
    )
    shortest_stay: int = 45
    travel_minutes: int = 20
    lunch_starts: tuple[int, int] = (11 * 60 + 30, 13 * 60 + 30)
    visits_before_cafe: int = 2
    max_slots: int = 6
    max_wishes: int = 4

    def radius_m(self) -> Column:
        """Return the request's search radius in whole metres, or null if it is out of range."""
        km = F.coalesce("radius_km", F.lit(self.default_radius_km))
        # Round before flooring, since 1.001 km evaluates to 1000.9999 m in floating point.
        return F.when(
            km.between(*self.radius_range_km),
            F.floor(F.round(km * 1000, 9)).cast("int"),
        )


PLAN_RULES = PlanRules()


def has_point() -> Column:
    return all_not_null(["latitude", "longitude"])


def validate_requests(requests: DataFrame, rules: PlanRules = PLAN_RULES) -> DataFrame:
    """Add a validation ``status`` and, for ``ok`` requests, the parsed times, radius and location method."""
    parsed = with_expensive_columns(
        requests,
        start_minute=parse_clock_minutes(
            F.coalesce("start_time", F.lit(rules.default_start))
        ),
        end_minute=parse_clock_minutes(
            F.coalesce("end_time", F.lit(rules.default_end))
        ),
        radius_m=rules.radius_m(),
        located_by=F.when(has_point(), "point").when(~is_blank(F.col("area")), "area"),
    )
    duration = F.col("end_minute") - F.col("start_minute")
    error_cases = [
        (
            F.col("category").isNull() | ~F.col("category").isin(*CATEGORIES),
            "bad_category",
        ),
        (F.col("radius_m").isNull(), "bad_radius"),
        (F.col("located_by").isNull(), "no_location"),
        (duration.isNull(), "bad_time"),
        (duration <= 0, "end_not_after_start"),
        (duration < rules.shortest_stay, "too_short"),
    ]
    derived_cols = ("start_minute", "end_minute", "radius_m", "located_by")
    validated = parsed.withColumn("status", first_match(error_cases, "ok"))
    return validated.withColumns(
        {name: F.when(F.col("status") == "ok", F.col(name)) for name in derived_cols}
    )


def _build_slots(rules: PlanRules) -> Column:
    """Build the day's slot array, appending up to ``max_slots`` slots while enough time remains."""
    category = F.col("category")
    day_end = F.col("end_minute")

    def add_slot(slots: Column, _step: Column) -> Column:
        last_slot = F.try_element_at(slots, F.lit(-1))
        start = F.coalesce(last_slot["end"] + rules.travel_minutes, "start_minute")
        kinds = slots["kind"]
        visit_count = F.array_size(kinds) - F.array_size(
            F.array_remove(kinds, category)
        )
        is_lunch_due = start.between(*rules.lunch_starts) & ~F.array_contains(
            kinds, "lunch"
        )
        is_cafe_due = (
            (category != "relax")
            & (visit_count >= rules.visits_before_cafe)
            & ~F.array_contains(kinds, "cafe")
        )
        kind = (
            F.when(is_lunch_due, "lunch").when(is_cafe_due, "cafe").otherwise(category)
        )
        durations = F.create_map(
            *(F.lit(item) for pair in rules.stay_minutes.items() for item in pair)
        )
        slot = record(
            kind=kind, start=start, end=F.least(start + durations[kind], day_end)
        )
        return F.when(
            day_end - start >= rules.shortest_stay, F.concat(slots, F.array(slot))
        ).otherwise(slots)

    return F.aggregate(
        F.array_repeat(F.lit(0), rules.max_slots), F.array().cast(_SLOTS_TYPE), add_slot
    )


def _parse_wishes(rules: PlanRules) -> Column:
    tokens = F.transform(
        F.split(F.coalesce("wishes", F.lit("")), _WISH_SEPARATORS), trim_white_space
    )
    return F.slice(F.array_remove(tokens, ""), 1, rules.max_wishes)


def build_schedules(validated: DataFrame, rules: PlanRules = PLAN_RULES) -> DataFrame:
    """Return the ``ok`` requests with their ``slots`` added and ``wishes`` parsed into an array."""
    return validated.filter(F.col("status") == "ok").withColumns(
        {"slots": _build_slots(rules), "wishes": _parse_wishes(rules)}
    )


def slot_times(slot: Column) -> list[Column]:
    return [
        F.when(slot.isNotNull(), format_clock_minutes(slot[bound])).alias(
            f"{bound}_time"
        )
        for bound in ("start", "end")
    ]


def explode_slots(schedules: DataFrame) -> DataFrame:
    slot = F.col("slot")
    return schedules.select(
        "request_id", F.posexplode_outer("slots").alias("index", "slot")
    ).select(
        "request_id",
        (F.col("index") + 1).alias("slot_no"),
        slot["kind"].alias("slot_kind"),
        *slot_times(slot),
        (slot["end"] - slot["start"]).alias("stay_minutes"),
    )


def explode_wishes(schedules: DataFrame) -> DataFrame:
    """Return one row per wish, assigning wish n to slot n. ``placed`` is false if that slot does not exist."""
    with_wishes = schedules.filter(F.array_size("wishes") > 0)
    wishes = with_wishes.select(
        "request_id", "slots", F.posexplode_outer("wishes").alias("index", "wish")
    )
    slot = F.get("slots", "index")
    return wishes.select(
        "request_id",
        (F.col("index") + 1).alias("wish_no"),
        "wish",
        slot.isNotNull().alias("placed"),
        *slot_times(slot),
        slot["kind"].alias("replaced_kind"),
    )
