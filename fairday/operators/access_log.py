"""HTTP access log analysis: failed calls, traffic metrics, and quotas replayed as a single global rate limiter.

Records may be delivered twice. Duplicates match in every column, so ``distinct`` is enough to deduplicate.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairday.functions.dates import utc_month, window_start
from fairday.functions.numeric import first_match, lookup
from fairday.functions.text import non_empty
from fairday.operators.ordering import top
from fairday.operators.reshape import summarise

COUNTER_KEY = ("client", "endpoint", "window_start")
_CALL_ORDER = ("logged_at", "request_id")
_LATENCY_LEVELS = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


@dataclass(frozen=True)
class Quotas:
    """Fixed-window rate limits per client and endpoint."""

    window_seconds: int = 60
    default: int = 60
    by_endpoint: Mapping[str, int] = field(
        default_factory=lambda: {
            "/api/forecast": 20,
            "/api/week": 15,
            "/api/compare": 30,
            "/api/plan": 20,
        }
    )
    exempt: tuple[str, ...] = ("/api/health", "/api/openapi.json")
    refresh_endpoint: str = "/api/compare"
    refreshes: int = 2

    def quota(self) -> Column:
        return lookup(F.col("endpoint"), self.by_endpoint, self.default)


QUOTAS = Quotas()


def route() -> Column:
    return F.substring_index("path", "?", 1)


def _query_string() -> Column:
    separator_pos = F.instr("path", "?")
    return F.when(separator_pos > 0, F.substr("path", separator_pos + 1))


def _endpoint() -> Column:
    return F.when(F.col("path").startswith("/api/share/"), "/api/share").otherwise(
        route()
    )


def _api_calls(log_df: DataFrame) -> DataFrame:
    return log_df.filter(F.col("path").startswith("/api/")).withColumn(
        "endpoint", _endpoint()
    )


def failed_calls(log_df: DataFrame) -> DataFrame:
    status = F.col("status")
    return (
        log_df.filter(status >= 400)
        .distinct()
        .select(
            "request_id",
            "logged_at",
            "method",
            route().alias("route"),
            _query_string().alias("query_text"),
            "status",
            first_match(
                [(status == 429, "throttled"), (status >= 500, "server")], "client"
            ).alias("error_class"),
            "duration_ms",
            "remote_addr",
        )
    )


def monthly_traffic(log_df: DataFrame) -> DataFrame:
    """Aggregate monthly traffic per endpoint. Client counts and latencies are estimated with fixed-size sketches."""
    month = utc_month(F.col("logged_at")).alias("month_start")
    client = F.when(F.col("remote_addr").isNotNull(), F.xxhash64("remote_addr")).alias(
        "client"
    )
    calls_df = (
        _api_calls(log_df)
        .select("request_id", "endpoint", month, "status", "duration_ms", client)
        .distinct()
    )
    latencies = F.percentile_approx("duration_ms", list(_LATENCY_LEVELS.values()))
    return summarise(
        calls_df,
        ["endpoint", "month_start"],
        calls=F.count("*"),
        failed_calls=F.count_if(F.col("status") >= 400),
        client_count=F.hll_sketch_estimate(F.hll_sketch_agg("client", 14)),
        **{name: latencies[i] for i, name in enumerate(_LATENCY_LEVELS)},
    )


def metered_calls(
    log_df: DataFrame, quotas: Quotas = QUOTAS, *extra_cols: Column
) -> DataFrame:
    """Return the deduplicated calls that count against a quota, with their counter key."""
    return (
        _api_calls(log_df)
        .filter(~F.col("endpoint").isin(*quotas.exempt))
        .select(
            *_CALL_ORDER,
            F.coalesce(non_empty(F.col("remote_addr")), F.lit("unknown")).alias(
                "client"
            ),
            "endpoint",
            *extra_cols,
        )
        .distinct()
        .withColumn(
            "window_start", window_start(F.col("logged_at"), quotas.window_seconds)
        )
    )


def rate_limit_decisions(log_df: DataFrame, quotas: Quotas = QUOTAS) -> DataFrame:
    """Return whether each call is allowed, the remaining quota, and the seconds until its window resets.

    Only calls up to the largest quota need ranking, since all later ones are denied. This avoids
    sorting a skewed key, such as a burst from one client within one window, in a single task.
    """
    calls_df = metered_calls(log_df, quotas)
    max_quota = max(quotas.default, *quotas.by_endpoint.values(), 0)
    ranked_df = top(calls_df, COUNTER_KEY, _CALL_ORDER, max_quota, "call_no").select(
        "request_id", "call_no"
    )
    remaining = quotas.quota() - F.coalesce("call_no", F.lit(max_quota + 1))
    elapsed_seconds = (
        F.unix_micros("logged_at") - F.unix_micros("window_start")
    ) / 1_000_000
    return calls_df.join(ranked_df, "request_id", "left").select(
        "request_id",
        "client",
        "endpoint",
        quotas.quota().alias("quota"),
        (remaining >= 0).alias("allowed"),
        F.greatest(remaining, F.lit(0)).alias("remaining"),
        (quotas.window_seconds - F.ceil(elapsed_seconds) + 1)
        .cast("int")
        .alias("reset_seconds"),
    )


def refresh_decisions(log_df: DataFrame, quotas: Quotas = QUOTAS) -> DataFrame:
    """Apply rate limits to comparison calls. Forced refreshes must pass the main quota, then the refresh quota."""
    refresh_param = F.regexp_extract(
        _query_string(), r"(?:\A|&)refresh(=[^&]*|)(?:&|\z)", 1
    )
    compare_df = log_df.filter(
        F.col("path").startswith(quotas.refresh_endpoint)
        & (route() == quotas.refresh_endpoint)
    )
    calls_df = metered_calls(
        compare_df, quotas, refresh_param.eqNullSafe("=1").alias("is_refresh")
    )
    passed_df = top(
        calls_df,
        COUNTER_KEY,
        _CALL_ORDER,
        quotas.by_endpoint.get(quotas.refresh_endpoint, quotas.default),
    )
    refresh_no = F.count_if("is_refresh").over(
        Window.partitionBy(*COUNTER_KEY).orderBy(*_CALL_ORDER)
    )
    decision = F.when(
        F.col("is_refresh") & (refresh_no > quotas.refreshes), "denied_refresh"
    ).otherwise("allowed")
    decisions_df = calls_df.join(
        passed_df.select("request_id", decision.alias("decision")), "request_id", "left"
    )
    return decisions_df.fillna({"decision": "denied_main"}).select(
        "request_id", "client", "window_start", "is_refresh", "decision"
    )


def window_usage(counters_df: DataFrame, quotas: Quotas = QUOTAS) -> DataFrame:
    """Split each counter's ``calls`` into allowed and denied counts according to its quota."""
    allowed = F.least("calls", quotas.quota())
    return counters_df.select(
        *COUNTER_KEY,
        quotas.quota().alias("quota"),
        "calls",
        allowed.alias("allowed_calls"),
        (F.col("calls") - allowed).alias("denied_calls"),
    )
