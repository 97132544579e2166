"""Serialize, parse and report on the JSON Lines log of served predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairday.config import CATEGORIES, MEASURES
from fairday.functions.dates import utc_date
from fairday.functions.members import (
    as_integer,
    as_number,
    as_object,
    as_string,
    get_variant_field,
)
from fairday.functions.numeric import all_not_null, ratio_or_zero
from fairday.functions.rules import recommendation_reason
from fairday.functions.statistics import mae, rmse
from fairday.functions.text import is_blank, non_empty, parse_date, parse_instant
from fairday.operators.json_lines import with_json_object
from fairday.operators.reshape import (
    with_pushdown_barrier,
    explode_variants,
    keep_last,
    explode_measures,
    record,
    summarise,
)

FORECAST_KINDS = ("forecast", "web_forecast")
CITY_KINDS = (*FORECAST_KINDS, "week", "web_week")
LIVE_KINDS = ("predict", "predict_batch", "web_predict", *FORECAST_KINDS)

ENTRY_COLUMNS = (
    "line_id",
    "logged_at",
    "kind",
    "city",
    "target_date",
    *MEASURES,
    "category",
    "confidence",
    "batch_size",
    "days_ahead",
)


def log_line(logged_at: Column, kind: Column | str, **payload: Column) -> Column:
    """Serialize a log record to JSON, omitting null fields."""
    options = {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssxxx",
        "timeZone": "UTC",
        "ignoreNullFields": "true",
    }
    return F.to_json(record(at=logged_at, kind=F.lit(kind), **payload), options)


def parse(lines: DataFrame, prefer_input: bool = True) -> DataFrame:
    """Parse lines into typed columns covering all record kinds; ``is_entry`` is false for unparseable lines.

    A field with the wrong type nulls only its own column. Measures come from the request input
    if ``prefer_input`` is set and the input is non-empty, otherwise from the forecast weather.
    """
    entry = F.col("entry")
    inputs = get_variant_field(entry, "input")
    weather = get_variant_field(entry, "weather")
    if prefer_input:
        weather = F.when(F.size(as_object(inputs)) > 0, inputs).otherwise(weather)
    fields = {
        name: as_string(get_variant_field(entry, name))
        for name in ("at", "kind", "city", "target_date", "category")
    }
    fields |= {
        name: get_variant_field(entry, name) for name in ("confidence", "count", "days")
    }
    extracted = with_json_object(lines, "line", "entry").withColumns(
        {**fields, "weather": weather}
    )
    typed = extracted.withColumns(
        {measure: get_variant_field(F.col("weather"), measure) for measure in MEASURES}
    ).withColumns(
        {
            "logged_at": parse_instant(F.col("at")),
            "kind": F.coalesce("kind", F.lit("unknown")),
            "target_date": parse_date(F.col("target_date")),
            "category": non_empty(F.col("category")),
            "batch_size": as_integer(F.col("count")),
            "days_ahead": as_integer(F.col("days")),
            **{name: as_number(F.col(name)) for name in (*MEASURES, "confidence")},
        }
    )
    return typed.select(*ENTRY_COLUMNS, "line", entry.isNotNull().alias("is_entry"))


def valid_entries(
    parsed: DataFrame, columns: Sequence[str] = ENTRY_COLUMNS, kinds: Sequence[str] = ()
) -> DataFrame:
    """Select ``columns`` from the valid entries, optionally filtered to ``kinds``."""
    valid = parsed.filter("is_entry")
    return with_pushdown_barrier(
        (valid.filter(F.col("kind").isin(*kinds)) if kinds else valid).select(*columns)
    )


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the non-blank lines that failed to parse."""
    return parsed.filter(~F.col("is_entry") & ~is_blank(F.col("line"))).select(
        "line_id", "line"
    )


def newest(entries: DataFrame, limit: int) -> DataFrame:
    """Return the last ``limit`` entries by file position. Each task keeps only its local top ``limit``."""
    return entries.orderBy(F.desc("line_id")).limit(limit)


def recent(parsed: DataFrame, limit: int = 100, kinds: Sequence[str] = ()) -> DataFrame:
    """Return the latest entries, ranked by ``recency`` (1 is the newest)."""
    detail_cols = ["logged_at", "kind", "category", "confidence", *MEASURES]
    latest = newest(valid_entries(parsed, ["line_id", *detail_cols], kinds), limit)
    collected = latest.agg(
        F.sort_array(F.collect_list(F.struct(*latest.columns)), asc=False).alias(
            "entries"
        )
    )
    indexed = collected.select(F.posexplode("entries").alias("index", "entry")).select(
        "index", "entry.*"
    )
    return indexed.select(
        "line_id", (F.col("index") + 1).alias("recency"), *detail_cols
    )


def summary(parsed: DataFrame) -> DataFrame:
    """Return a single row with line counts, time range, average weather and average confidence."""
    return summarise(
        parsed,
        [],
        entries=F.count_if("is_entry"),
        skipped_lines=F.count_if(~F.col("is_entry")),
        first_at=F.min("logged_at"),
        last_at=F.max("logged_at"),
        **{f"avg_{name}": F.avg(name) for name in (*MEASURES, "confidence")},
    )


def usage_breakdown(parsed: DataFrame) -> DataFrame:
    """Compute the count, share and rank of each request kind and category, including zero-count categories."""
    dimensions = ("kind", "category")
    items = explode_variants(
        valid_entries(parsed, dimensions),
        [],
        ({"dimension": F.lit(d), "item": F.col(d), "n": F.lit(1)} for d in dimensions),
    )
    zero_counts = explode_variants(
        parsed.sparkSession.range(0, 1, numPartitions=1),
        [],
        (
            {"dimension": F.lit("category"), "item": F.lit(category), "n": F.lit(0)}
            for category in CATEGORIES
        ),
    )
    # Group unknown categories under a null item that counts towards the total but is not reported.
    is_reported = (F.col("dimension") == "kind") | F.col("item").isin(*CATEGORIES)
    combined = (
        items.dropna(subset=["item"])
        .unionByName(zero_counts)
        .withColumn("item", F.when(is_reported, F.col("item")))
    )
    # The window runs over aggregated data only: one row per request kind or category.
    dimension_window = Window.partitionBy("dimension")
    ranked = summarise(combined, ["dimension", "item"], n=F.sum("n")).withColumns(
        {
            "share": ratio_or_zero(F.col("n"), F.sum("n").over(dimension_window)),
            "rank_no": F.row_number().over(
                dimension_window.orderBy(F.isnull("item"), F.desc("n"), "item")
            ),
        }
    )
    return ranked.dropna(subset=["item"])


def reasons(parsed: DataFrame) -> DataFrame:
    """Reconstruct the reason shown with each logged recommendation."""
    entries = valid_entries(parsed, ["line_id", "category", *MEASURES])
    recommendations = entries.filter(
        F.col("category").isin(*CATEGORIES) & all_not_null(MEASURES)
    )
    return recommendations.select(
        "line_id", "category", recommendation_reason().alias("reason")
    )


def requested_cities(parsed: DataFrame, cities: DataFrame) -> DataFrame:
    """Count forecast requests per city, flagging those found in ``cities`` as ``known``."""
    requests = valid_entries(parsed, ["line_id", "city"], CITY_KINDS).dropna(
        subset=["city"]
    )
    counts = summarise(
        requests, ["city"], calls=F.count("*"), last_line_id=F.max("line_id")
    )
    return counts.join(cities.withColumn("known", F.lit(True)), "city", "left").select(
        "city",
        F.col("known").isNotNull().alias("known"),
        "latitude",
        "longitude",
        "calls",
        "last_line_id",
    )


def served_forecast_errors(lines: DataFrame, days: DataFrame) -> DataFrame:
    """Compute error metrics per month and measure, comparing each day's last served forecast with actuals."""
    forecasts = valid_entries(
        parse(lines, prefer_input=False),
        ["city", "target_date", "line_id", *MEASURES],
        FORECAST_KINDS,
    )
    latest = keep_last(forecasts.dropna(), ["city", "target_date"], ["line_id"])
    actuals = days.select(
        "city",
        F.col("obs_date").alias("target_date"),
        F.struct(*MEASURES).alias("stored"),
    )
    errors = explode_measures(
        latest.join(actuals, ["city", "target_date"]),
        [F.trunc("target_date", "month").alias("month_start")],
        lambda measure: {"error": F.col(measure) - F.col("stored")[measure]},
    )
    error = F.col("error")
    return summarise(
        errors,
        ["month_start", "measure"],
        n=F.count("*"),
        mae=mae(error),
        rmse=rmse(error),
        bias=F.avg(error),
    )


def daily_usage(entries: DataFrame) -> DataFrame:
    """Aggregate usage counters per UTC date and kind. All counters are additive across batches."""
    return summarise(
        entries,
        [utc_date(F.col("logged_at")).alias("log_date"), "kind"],
        entries=F.count("*"),
        **{
            category: F.count_if(F.col("category") == category)
            for category in CATEGORIES
        },
        confidence_sum=F.sum("confidence"),
        confidence_count=F.count("confidence"),
    )
