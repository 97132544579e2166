import hashlib
import json
import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from rows import CSV_HEADER, collect_sorted_tuples

from fairday import session
from fairday.operators.dataset_files import file_hashes
from fairday.operators.validation import InvalidDatasetError
from fairday.sources import text_files
from fairday.sources.commits import GRACE_COMMITS, CommitFolder, KeyedTable, Table
from fairday.sources.datasets import read_dataset
from fairday.sources.files import Folder


def ids(table: Table, **options) -> list[int]:
    return sorted(row.id for row in table.read(**options).collect())


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_file_formats_round_trip(spark, make, output, file_format):
    texts = [" padded ", "", None, 'a,"b"\\', "two\nlines", "😀"]
    df = make(
        "id int, text string", [{"id": i, "text": text} for i, text in enumerate(texts)]
    )
    Table(spark, output, file_format).append(df)
    assert collect_sorted_tuples(Table(spark, output).read(), "id", "text") == list(
        enumerate(texts)
    )


def test_failed_write_or_validation_leaves_table_unchanged(spark, output):
    def fail_validation(_written_df):
        raise InvalidDatasetError

    table = Table(spark, output)
    table.append(spark.range(2))
    with pytest.raises(SparkRuntimeException):
        table.replace(spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()))
    with pytest.raises(InvalidDatasetError):
        table.replace(spark.range(9), check=fail_validation)
    assert ids(table) == [0, 1]
    table.replace(spark.range(5, 6))
    assert ids(table) == [5]
    assert ids(table, before=1) == [0, 1]
    assert [Path(path).name[:18] for path in table.obsolete_paths()] == [
        "0000000001-since-0"
    ] * 2


def test_append_is_idempotent_per_commit_number(spark, output):
    table = Table(spark, output)
    for _ in range(2):
        table.append(spark.range(2), number=0)
    assert ids(table) == [0, 1]


def test_reading_table_without_commits_fails(spark, output):
    with pytest.raises(FileNotFoundError):
        Table(spark, output).read()


def test_keyed_table_compacts_commits(spark, output):
    table = KeyedTable(
        spark, output, lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )
    table.FOLD = 2
    for commit_number in range(7):
        table.upsert(
            spark.range(2).withColumn("n", F.lit(commit_number).cast("bigint")),
            commit_number,
        )
    assert [(commit.since, commit.number) for commit in table.changes.commits()] == [
        (6, 6),
        (4, 5),
        (0, 3),
    ]
    assert collect_sorted_tuples(table.read(), "id", "n") == [(0, 21), (1, 21)]


def test_finds_latest_commit_without_listing_old_commits(spark, output, monkeypatch):
    for commit_number in [*range(0, 30_000, 150), 30_000, 30_001]:
        with CommitFolder(spark, output).committing(commit_number, since=0):
            pass
    listed_entries, list_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listed_entries.extend(entries := list_names(folder)) or entries,
    )
    assert [commit.number for commit in CommitFolder(spark, output).commits()] == [
        30_001
    ]
    assert len(listed_entries) == 4 + 1 + 2
    assert next(CommitFolder(spark, output).commits(before=30_000)).number == 29_850


def test_writer_expires_only_its_own_superseded_commits_after_grace_period(
    spark, output
):
    with CommitFolder(spark, output).committing(0, since=0):
        pass
    writer = CommitFolder(spark, output)
    for commit_number in range(1, GRACE_COMMITS + 6):
        with writer.committing(commit_number, since=0):
            pass
    remaining_commits = sorted(
        int(marker.parent.name[:10]) for marker in Path(output).rglob("_COMMITTED")
    )
    assert remaining_commits == [0, *range(5, GRACE_COMMITS + 6)]


def test_native_spark_reader_loads_current_rows_from_data_paths(spark, output):
    table = Table(spark, output)
    table.append(spark.range(9))
    table.replace(spark.range(1))
    table.append(spark.range(1, 2))
    assert collect_sorted_tuples(spark.read.parquet(*table.data_paths()), "id") == [
        (0,),
        (1,),
    ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_fake_session(master: str, conf: dict):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert (
        session.get_shared_folder(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert Path(session.get_shared_folder(make_fake_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(make_fake_session("yarn", {}))


@pytest.mark.parametrize(
    ("row_bytes", "strategy"), [(100, "BroadcastHashJoin"), (2**30, "SortMergeJoin")]
)
def test_broadcasts_only_small_dataframes(spark, capsys, row_bytes, strategy):
    spark.range(9).join(
        session.broadcast_if_small(spark.range(3), F.lit(row_bytes)), "id"
    ).explain()
    assert strategy in capsys.readouterr().out


def test_preserves_line_order_across_file_splits(spark, tmp_path):
    contents = ["".join(f"{name} line {i}\n" for i in range(2000)) for name in "ab"]
    for name, content in zip("ab", contents, strict=True):
        (tmp_path / f"{name}.csv").write_text(content)
    os.utime(tmp_path / "b.csv", (1, 1))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 5000)
    lines_df = text_files.read_dataset_files(small_split_session, str(tmp_path))
    hashes_oldest_first = collect_sorted_tuples(
        file_hashes(lines_df), "file_id", "sha256"
    )
    assert [row[1] for row in hashes_oldest_first] == [
        hashlib.sha256(text.encode()).hexdigest() for text in contents[::-1]
    ]
    assert (
        text_files.read_dataset_files(spark, str(tmp_path / "a.csv")).first().file_id
        == hashes_oldest_first[1][0]
    )
    log_df = text_files.read_log_files(small_split_session, str(tmp_path))
    assert collect_sorted_tuples(log_df, "line_id", "line") == list(
        enumerate("".join(contents).splitlines(), start=1)
    )


def test_quarantines_malformed_and_incomplete_access_log_lines(spark, tmp_path, output):
    record = {
        "request_id": "a",
        "timestamp": "2025-03-01T12:00:00+00:00",
        "method": "GET",
        "path": "/",
        "status": 404,
    }
    partial_record = json.dumps(record | {"status": None})
    (tmp_path / "access.log").write_text(
        f"starting up\n\n{json.dumps(record)}\n{partial_record}\n"
    )
    access_log_df = text_files.read_access_log_files(
        spark, str(tmp_path / "access.log"), output
    )
    assert collect_sorted_tuples(access_log_df, "request_id", "status") == [("a", 404)]
    assert collect_sorted_tuples(Table(spark, output).read(), "line", "missing") == [
        ("starting up", ["request_id", "logged_at", "method", "path", "status"]),
        (partial_record, ["status"]),
    ]


def test_csv_dataset_is_validated_on_read(spark, tmp_path):
    valid_path = tmp_path / "good.csv"
    invalid_path = tmp_path / "bad.csv"
    valid_path.write_text(f"{CSV_HEADER}\nAshby,2024-05-01,1.5,0,2,50\n")
    invalid_path.write_text(f"{CSV_HEADER}\nAshby,2024-05-01,warm,0,2,50\n")
    assert collect_sorted_tuples(
        read_dataset(spark, str(valid_path)), "city", "temperature"
    ) == [("Ashby", 1.5)]
    with pytest.raises(InvalidDatasetError, match="not_number in temperature"):
        read_dataset(spark, str(invalid_path))
