"""Line deduplication by site-relative frequency.

A line is boilerplate on a site if it appears in too large a fraction of that site's pages. The same line
is kept on sites where it is rare. Counting shuffles only line hashes, after partial aggregation.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairday.llm.frames import join_lookup, null_safe_key, unique_column_name
from fairday.operators.reshape import record, summarise, with_expensive_columns
from fairday.session import materialize

# Array and map lookups are linear scans in Spark, so each site's hashes are split into small buckets.
_NUM_HASH_BUCKETS = 256


@dataclass(frozen=True)
class BoilerplateRule:
    """A line is dropped if it appears in more than ``max_ratio`` of its site's pages and in at least ``min_pages``.

    Without ``min_pages``, every line of a site with few pages would exceed the ratio.
    """

    max_ratio: float = 0.02
    min_pages: int = 5


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def _split_lines(text_column: str) -> Column:
    return F.split(F.col(text_column).cast("string"), "\n")


def find_boilerplate_lines(
    pages: DataFrame,
    rule: BoilerplateRule = BoilerplateRule(),
    site_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Return ``site``, ``line_hash``, ``pages`` and ``site_pages`` for every boilerplate line.

    The row count per site is bounded by its mean lines per page divided by ``max_ratio``, regardless of page count.
    """
    site_key = null_safe_key(site_column)
    site_totals = materialize(
        summarise(pages, [site_key.alias("key")], value=F.count("*"), uses=F.count("*"))
    )
    hashes = F.array_distinct(F.transform(_split_lines(text_column), _line_hash))
    lines = pages.select(site_key.alias("site"), F.explode(hashes).alias("line_hash"))
    counts = summarise(
        lines.filter(F.col("line_hash") != _line_hash(F.lit(""))),
        lines.columns,
        pages=F.count("*"),
    )
    candidates = join_lookup(
        counts.filter(F.col("pages") >= rule.min_pages),
        F.col("site"),
        site_totals,
        "site_pages",
    )
    return candidates.filter(
        F.col("pages") / F.col("site_pages") > rule.max_ratio
    ).withColumn("site", F.col("site.name"))


def drop_boilerplate(
    pages: DataFrame,
    rule: BoilerplateRule = BoilerplateRule(),
    site_column: str = "source",
    text_column: str = "text",
    with_counts: bool = True,
) -> DataFrame:
    """Remove boilerplate lines from each row's text, optionally adding ``lines_kept`` and ``lines_dropped`` counts.

    ``site_column`` holds the host; for URLs, derive it with ``try_parse_url(url, 'HOST')``. Lines are split
    on line feeds and compared after trimming spaces, tabs and carriage returns. Retained lines keep their
    content and order. Blank lines and lines exactly at the ratio threshold are always retained.

    Every row counts as a page, including duplicate rows and null texts, and a line counts once per page.
    Pages with a null site are grouped as one site. Null text stays null with both counts zero, and a page
    containing only boilerplate becomes an empty string. Other columns pass through unless their name
    collides with a count column. Empty input produces empty output.
    """
    boilerplate_lines = find_boilerplate_lines(pages, rule, site_column, text_column)
    bucket = F.pmod("line_hash", F.lit(_NUM_HASH_BUCKETS)).alias("shelf")
    buckets = summarise(
        boilerplate_lines,
        ["site", "site_pages", bucket],
        hashes=F.collect_list("line_hash"),
    )
    site_lookup = summarise(
        buckets,
        [null_safe_key("site").alias("key")],
        value=F.map_from_entries(F.collect_list(F.struct("shelf", "hashes"))),
        uses=F.max("site_pages"),
        bytes=F.sum(8 * F.size("hashes") + 32),
    )
    blocklist_column = unique_column_name(pages, "banned")
    kept_column = unique_column_name(pages, "kept")
    joined = join_lookup(
        pages,
        null_safe_key(site_column),
        materialize(site_lookup),
        blocklist_column,
        F.col("bytes"),
    )

    def should_keep(line: Column) -> Column:
        is_blocked = F.array_contains(
            F.try_element_at(
                blocklist_column, F.pmod(line["hash"], F.lit(_NUM_HASH_BUCKETS))
            ),
            line["hash"],
        )
        return ~F.coalesce(is_blocked, F.lit(False))

    hashed_lines = F.transform(
        _split_lines(text_column), lambda line: record(text=line, hash=_line_hash(line))
    )
    cleaned = with_expensive_columns(
        joined, **{kept_column: F.filter(hashed_lines, should_keep)["text"]}
    )
    counts = {
        "lines_kept": F.coalesce(F.array_size(kept_column), F.lit(0)).cast("long"),
        "lines_dropped": F.coalesce(
            F.array_size(_split_lines(text_column)) - F.array_size(kept_column),
            F.lit(0),
        ).cast("long"),
    }
    output_columns = {
        text_column: F.array_join(kept_column, "\n"),
        **(counts if with_counts else {}),
    }
    return cleaned.withColumns(output_columns).drop(blocklist_column, kept_column)
