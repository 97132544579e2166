"""Read the append-only store of shared plans, with last-write-wins semantics per plan ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairday.functions.members import as_string, get_variant_field
from fairday.functions.text import non_empty, parse_instant
from fairday.operators.access_log import route
from fairday.operators.json_lines import with_json_object
from fairday.operators.reshape import summarise

_TEXT_COLUMNS = ("category", "area", "plan_markdown")
_DETAIL_COLUMNS = ("line_id", "created_at", *_TEXT_COLUMNS)


def parse(lines: DataFrame) -> DataFrame:
    """Parse each JSON line into one write record; ``plan_id`` is null if the line is malformed or has no ID."""
    entry = F.col("entry")
    return with_json_object(lines, "line", "entry").select(
        non_empty(as_string(get_variant_field(entry, "id"))).alias("plan_id"),
        F.lit(1).cast("bigint").alias("writes"),
        "line_id",
        parse_instant(as_string(get_variant_field(entry, "created_at"))).alias(
            "created_at"
        ),
        *(
            as_string(get_variant_field(entry, name)).alias(name)
            for name in _TEXT_COLUMNS
        ),
        "line",
    )


def latest(writes: DataFrame) -> DataFrame:
    """Return the latest version of each plan and its total number of ``writes``.

    The output can be passed back in for incremental aggregation.
    """
    valid_writes = writes.filter(F.col("plan_id").isNotNull())
    latest_record = F.max_by(F.struct(*_DETAIL_COLUMNS), "line_id")
    return summarise(
        valid_writes, ["plan_id"], writes=F.sum("writes"), last=latest_record
    ).select("plan_id", "writes", "last.*")


def opened_plans(access_log: DataFrame, lines: DataFrame) -> DataFrame:
    """Count opens per plan ID and join the latest plan version; ``found`` is false for dead links."""
    share_requests = access_log.filter(
        F.col("path").startswith("/share/") | F.col("path").startswith("/api/share/")
    )
    plan_id = F.regexp_extract(route(), r"\A(?:/api)?/share/([^/]+)\z", 1).alias(
        "plan_id"
    )
    open_events = share_requests.select("request_id", plan_id).filter(
        F.col("plan_id") != ""
    )
    open_counts = summarise(
        open_events, ["plan_id"], opens=F.count_distinct("request_id")
    )
    joined = open_counts.join(latest(parse(lines)), "plan_id", "left")
    return joined.select(
        "plan_id",
        "opens",
        F.col("line_id").isNotNull().alias("found"),
        *_DETAIL_COLUMNS,
    )
