"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairday.operators.ordering import with_row_number, with_running_totals
from fairday.operators.reshape import record, summarise
from fairday.session import MAX_BROADCAST_BYTES, materialize

ROWS_PER_SALT = 50_000
MAX_HOT_KEYS = 100_000

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Reduce the Arrow batch size, unless the session already sets one.

    Call at job startup. Spark holds several copies of each default 64 MB batch while transferring it to Python.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def text_or_empty(name: str) -> Column:
    """Return text that Python can decode: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def select_id_and_text(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``."""
    return documents.select(
        F.col(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )


def document_key(id_column: str, text_column: str) -> Column:
    """Build a document key that avoids shuffling the text. Its content hash disambiguates duplicate and null ids."""
    return record(
        doc_id=F.col(id_column).cast("long"),
        content=F.xxhash64(F.col(text_column).cast("string")),
    )


def null_safe_key(column: str) -> Column:
    """Build a null-safe join key by wrapping the column in a struct, as field ``name``."""
    return record(name=F.col(column).cast("string"))


def join_lookup(
    rows: DataFrame,
    key: Column,
    lookup: DataFrame,
    name: str,
    value_bytes: Column | int = 32,
) -> DataFrame:
    """Left-join ``lookup`` on ``key`` and add its ``value`` as column ``name``, which is null for unmatched rows.

    ``lookup`` is read more than once. It must have one entry per ``key``, with that key's row count in
    ``uses``. It is broadcast if its measured size allows. Otherwise both sides are shuffled, and hot keys
    are salted in proportion to their row count.
    """
    entry_bytes = F.octet_length(F.col("key").cast("string")) + value_bytes + 64
    total_bytes, total_rows = lookup.agg(F.sum(entry_bytes), F.sum("uses")).first()
    key_column = unique_column_name(rows, f"{name}_match")
    salt_column = unique_column_name(rows, f"{name}_salt")
    if (total_bytes or 0) <= MAX_BROADCAST_BYTES:
        entries = lookup.select(
            F.col("key").alias(key_column), F.col("value").alias(name)
        )
        return rows.join(F.broadcast(entries), key == F.col(key_column), "left").drop(
            key_column
        )

    lookup = lookup.withColumn(
        "salts", F.ceil(F.col("uses") / max(ROWS_PER_SALT, total_rows / MAX_HOT_KEYS))
    )
    hot_keys = lookup.filter(F.col("salts") > 1).select(
        F.col("key").alias(key_column), F.col("salts").alias(salt_column)
    )
    salted = rows.join(F.broadcast(hot_keys), key == F.col(key_column), "left").drop(
        key_column
    )
    salted = salted.withColumn(
        salt_column, F.spark_partition_id() % F.coalesce(salt_column, F.lit(1))
    )
    entries = lookup.withColumn("salt", explode_salts(F.col("salts")))
    entries = entries.select(
        F.struct("key", "salt").alias(key_column), F.col("value").alias(name)
    )
    join_condition = (key == F.col(key_column)["key"]) & (
        F.col(salt_column) == F.col(key_column)["salt"]
    )
    return salted.join(entries.hint("merge"), join_condition, "left").drop(
        key_column, salt_column
    )


def find_duplicate_keys(rows: DataFrame) -> DataFrame:
    """Return the ``key`` values that occur more than once, as a lookup table for :func:`join_lookup`."""
    return materialize(
        summarise(rows, ["key"], uses=F.count("*"), value=F.lit(True)).filter(
            F.col("uses") > 1
        )
    )


def with_occurrence_numbers(rows: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Add ``use``, a 1-based row number within each ``key``.

    Only rows matching ``duplicate_keys`` are shuffled for numbering. Range partitioning spreads hot keys across tasks.
    """
    first_occurrence = F.lit(1).cast("long")
    if duplicate_keys.isEmpty():
        return rows.withColumn("use", first_occurrence)
    flagged = join_lookup(rows, F.col("key"), duplicate_keys, "repeated").withColumn(
        "origin", F.spark_partition_id()
    )
    unique_rows = flagged.filter(F.isnull("repeated")).withColumn(
        "use", first_occurrence
    )
    duplicate_rows = with_row_number(
        flagged.filter("repeated"), ["key"], ["origin"], "use"
    )
    return unique_rows.unionByName(duplicate_rows).drop("repeated", "origin")


def with_prefix_sums(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value_column: str
) -> DataFrame:
    """Add ``<value_column>_so_far``, a running total per key. Range partitioning spreads hot keys across tasks."""
    # Range boundaries are sampled, so materialize the partitions before two branches of the plan depend on them.
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    summed = with_running_totals(
        partitioned, keys, F.col("_range"), order, {value_column: F.col(value_column)}
    )
    return summed.drop("_range", f"{value_column}_total")


def salt_bucket_count(count: Column, limit: int) -> Column:
    """Return the number of salt buckets needed for ``count`` rows, with at most about ``limit`` rows per bucket."""
    return F.greatest(F.ceil(count / limit), F.lit(1)).cast("int")


def hash_salt(value: Column | str, parts: Column) -> Column:
    return F.pmod(F.xxhash64(value), parts).cast("int")


def explode_salts(parts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), parts - 1))
