"""Tests for shuffling rows in compressed batches."""

from unittest.mock import patch

from fairday.operators import buckets, features


def test_groups_split_across_batches_are_reassembled(spark):
    df = spark.range(30_000, numPartitions=2).selectExpr(
        "nullif(id % 7, 0) AS key", "id"
    )
    with patch.object(buckets, "BUCKET_ROWS", 2500):
        sums = buckets.apply_to_groups(
            df,
            30_000,
            "key",
            lambda table: table.group_by("key").aggregate([("id", "sum")]),
            "key long, id_sum long",
        ).collect()
    assert len(sums) == 7 and dict(sums) == {
        key or None: sum(range(key, 30_000, 7)) for key in range(7)
    }


def test_city_series_shuffles_batches_instead_of_rows(training_days, capsys):
    features.city_series(training_days).explain("formatted")
    (exchange,) = (
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange\n" in node
    )
    assert "piece" in exchange and "temperature" not in exchange
