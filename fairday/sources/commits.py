"""Output tables with atomic commits, safe against job failures and retries.

Each write goes to a new numbered subfolder and becomes visible only once it has a commit marker.
Nothing is renamed or overwritten, so this is as safe on an object store as on HDFS, and a job can
read a table while writing its next version. A table supports only one writer at a time.

Commits are nested in folders of 10,000 and then 100. Finding the latest commit takes three small
directory listings, no matter how long a stream has been running.
"""

import math
import re
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fairday.sources.files import Folder

# A writer deletes its own commits this many commits after they were superseded.
GRACE_COMMITS = 20

_PARTITION_COLUMN = "part"
_SORT_KEY_COLUMN = "_place"
_COMMIT_MARKER = "_COMMITTED"
_LAYOUT_FILE = "_layout.json"
_COMMIT_NAME_PATTERN = re.compile(r"(\d+)-since-(\d+)-[0-9a-f]+")

# Options that make text formats round-trip losslessly.
_FORMAT_OPTIONS = {
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "nullValue": "\\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


class Commit(NamedTuple):
    """A commit, which supersedes all earlier commits numbered ``since`` or higher."""

    number: int
    since: int
    path: str


class CommitFolder:
    """A folder of numbered commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._own: list[Commit] = []
        self._superseded: list[tuple[int, Commit]] = []

    def _attempts(self, get_upper_bound: Callable[[], float]) -> Iterator[Commit]:
        """Lazily list complete and incomplete commits numbered below ``get_upper_bound()``, newest first."""

        def walk(folder: Folder) -> Iterator[Commit]:
            for name in reversed(folder.names()):
                if name.isdigit() and int(name) < get_upper_bound():
                    yield from walk(folder.child(name))
                elif (match := _COMMIT_NAME_PATTERN.fullmatch(name)) and int(
                    match[1]
                ) < get_upper_bound():
                    yield Commit(int(match[1]), int(match[2]), f"{folder.path}/{name}")

        return walk(self._folder)

    def commits(self, before: int | None = None) -> Iterator[Commit]:
        """Yield the active commits, newest first, optionally from the snapshot preceding commit ``before``."""
        upper_bound = math.inf if before is None else before
        for commit in self._attempts(lambda: upper_bound):
            if Folder(self.spark, commit.path).has(_COMMIT_MARKER):
                upper_bound = commit.since
                yield commit

    def newest(self) -> Commit | None:
        return next(self.commits(), None)

    def exists(self) -> bool:
        return self.newest() is not None

    def obsolete_paths(self) -> list[str]:
        """Return the paths of superseded and incomplete commits, safe to delete while no job uses the folder."""
        latest = self.newest()
        # A restarted stream may need the snapshot preceding the latest commit.
        retained_paths = {
            commit.path
            for commit in (
                *self.commits(),
                *self.commits(latest.number if latest else None),
            )
        }
        return [
            commit.path
            for commit in self._attempts(lambda: math.inf)
            if commit.path not in retained_paths
        ]

    def next_number(self) -> int:
        latest = self.newest()
        return latest.number + 1 if latest else 0

    @contextmanager
    def committing(self, number: int, since: int) -> Iterator[Folder]:
        """Yield a new subfolder and commit it if the ``with`` block exits without an error."""
        prefix = "/".join(
            f"{number - number % range_size:010d}" for range_size in (10_000, 100)
        )
        target = self._folder.child(
            f"{prefix}/{number:010d}-since-{since}-{uuid.uuid4().hex[:12]}"
        )
        yield target
        target.write_text(_COMMIT_MARKER, "")
        self._expire(Commit(number, since, target.path))

    def _expire(self, latest: Commit) -> None:
        """Delete superseded commits past the grace period, but only those written by this instance."""
        while self._own and self._own[-1].number >= latest.since:
            self._superseded.append((latest.number, self._own.pop()))
        self._own.append(latest)
        while (
            self._superseded and self._superseded[0][0] <= latest.number - GRACE_COMMITS
        ):
            Folder(self.spark, self._superseded.pop(0)[1].path).remove()


class Table(CommitFolder):
    """A table stored as commits. ``file_format`` applies only to new tables; existing tables keep their format.

    Streaming jobs pass their batch ID as ``number``. Writes with an already committed number are
    skipped, which makes batch replays idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        super().__init__(spark, path)
        latest = self.newest()
        self._format = (
            Folder(spark, latest.path).read_json(_LAYOUT_FILE)["format"]
            if latest
            else file_format
        )

    def append(self, df: DataFrame, number: int | None = None) -> None:
        self.write(df, number)

    def replace(
        self,
        df: DataFrame,
        number: int | None = None,
        check: Callable[[DataFrame], object] | None = None,
    ) -> None:
        self.write(df, number, since=0, check=check)

    def write(
        self,
        df: DataFrame,
        number: int | None = None,
        since: int | None = None,
        check: Callable[[DataFrame], object] | None = None,
        in_parts: bool = False,
    ) -> None:
        """Write ``df`` as a commit, partitioned by its ``part`` column if ``in_parts`` is set.

        ``check`` validates the written data before the commit and can abort it by raising.
        """
        next_number = self.next_number()
        number = next_number if number is None else number
        if number < next_number:
            return
        with self.committing(number, number if since is None else since) as target:
            writer, stored_df = (
                (df.write.partitionBy(_PARTITION_COLUMN), df.drop(_PARTITION_COLUMN))
                if in_parts
                else (df.write, df)
            )
            writer.save(
                target.path, self._format, **_FORMAT_OPTIONS.get(self._format, {})
            )
            target.write_json(
                _LAYOUT_FILE,
                {"format": self._format, "schema": stored_df.schema.jsonValue()},
            )
            if check:
                check(self._load([target.path]))

    def data_paths(self, before: int | None = None, since: int = 0) -> list[str]:
        """Return the table's data folders, for reading it without this library."""
        return [
            commit.path
            for commit in takewhile(
                lambda commit: commit.number >= since, self.commits(before)
            )
        ]

    def read(
        self,
        before: int | None = None,
        since: int = 0,
        like: DataFrame | None = None,
        parts: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the commits in the range ``[since, before)``, optionally only the partitions in ``parts``.

        If there are no commits, return an empty DataFrame with the schema of ``like``, or raise if it is not given.
        """
        if paths := self.data_paths(before, since):
            return self._load(paths, parts)
        if like is None:
            raise FileNotFoundError(f"Nothing has been committed to {self.path}")
        return like.limit(0)

    def unseen(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows of ``df`` whose key is not yet in the table."""
        return (
            df.join(self.read().select(key), key, "left_anti").select(df.columns)
            if self.exists()
            else df
        )

    def append_unseen(self, df: DataFrame, key: str) -> None:
        """Append only rows with new keys, so that reruns are idempotent."""
        self.append(self.unseen(df, key))

    def _load(
        self, paths: list[str], parts: Collection[int] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(
            Folder(self.spark, paths[0]).read_json(_LAYOUT_FILE)["schema"]
        )
        if parts is not None:
            partition_names = {
                f"{_PARTITION_COLUMN}={partition}" for partition in parts
            }
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in Folder(self.spark, path).names()
                if name in partition_names
            ]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        options = {
            "recursiveFileLookup": "true",
            **_FORMAT_OPTIONS.get(self._format, {}),
        }
        return self.spark.read.load(paths, self._format, schema, **options)


@dataclass(frozen=True)
class RangePartitioning:
    """Partitioning into ranges of size ``width`` on ``place``, an integer sort key derived from the row key."""

    place: Column
    width: int

    def columns(self) -> dict[str, Column]:
        sort_key = F.coalesce(self.place, F.lit(0)).cast("bigint")
        return {
            _SORT_KEY_COLUMN: sort_key,
            _PARTITION_COLUMN: F.floor(sort_key / self.width),
        }


class KeyedTable:
    """A merge-on-read table with one row per key. Upsert cost scales with the change, not the table size.

    ``merge`` reduces rows to one per key and must give the same result regardless of batching.
    Changes are appended as commits. Every 10th upsert compacts the previous 9, every 100th the
    previous 99, and so on, which keeps the number of commits to read small. A merged row that
    matches ``gone`` is a tombstone and is treated as deleted.
    """

    FOLD = 10

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        parts: RangePartitioning | None = None,
        gone: Column | None = None,
    ):
        self.changes = Table(spark, path)
        self._merge = merge
        self._parts = parts
        self._present = F.lit(True) if gone is None else ~gone

    def upsert(self, df: DataFrame, number: int) -> None:
        compaction_size = 1
        while (number + 1) % (compaction_size * self.FOLD) == 0:
            compaction_size *= self.FOLD
        since = number + 1 - compaction_size
        if compaction_size > 1:
            df = df.unionByName(
                self.changes.read(before=number, since=since, like=df).drop(
                    _SORT_KEY_COLUMN
                )
            )
        # Keep tombstones until a full compaction, since they must outlive the older changes they delete.
        df = self._merge(df) if since else self._merge(df).filter(self._present)
        if self._parts:
            df = (
                df.withColumns(self._parts.columns())
                .hint("rebalance", _PARTITION_COLUMN)
                .sortWithinPartitions(_PARTITION_COLUMN, _SORT_KEY_COLUMN)
            )
        self.changes.write(df, number, since, in_parts=bool(self._parts))

    def read(self) -> DataFrame:
        return self._merge(self.changes.read().drop(_SORT_KEY_COLUMN)).filter(
            self._present
        )

    def changes_near(self, batch_df: DataFrame, before: int) -> DataFrame:
        """Read the unmerged changes that may share a key with ``batch_df``, pruned by partition and sort key range."""
        key_ranges = (
            batch_df.withColumns(self._parts.columns())
            .groupBy(_PARTITION_COLUMN)
            .agg(F.min(_SORT_KEY_COLUMN), F.max(_SORT_KEY_COLUMN))
            .collect()
        )
        predicate = (
            " OR ".join(
                f"{_SORT_KEY_COLUMN} BETWEEN {low} AND {high}"
                for _, low, high in key_ranges
            )
            or "false"
        )
        return (
            self.changes.read(
                before, parts=[partition for partition, _, _ in key_ranges]
            )
            .filter(predicate)
            .drop(_SORT_KEY_COLUMN)
        )
