"""Versioned Parquet tables with atomic, idempotent writes for batch and streaming jobs.

Each write goes to its own directory and is committed by an empty marker file named after it, so a
job that fails midway leaves the table unchanged. Each write also has a label, such as a batch ID,
that acts as an idempotency key: an already committed label is skipped, so reruns create no
duplicates. Files are never renamed, overwritten or deleted. A table supports one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from citeweave.jvm import Folder

SNAPSHOT, INCREMENT = "snapshot", "increment"


class Commit(NamedTuple):
    """A committed write: either a full table snapshot or an increment."""

    version: int
    kind: str
    label: str
    folder: str

    @classmethod
    def named(cls, folder: str) -> Commit:
        """Parse a commit from its directory name."""
        version, kind, label, _attempt_id = folder.split(".")
        return cls(int(version), kind, label, folder)


class StoredTable:
    """A table made up of the latest snapshot and subsequent increments. The commit log is loaded once, on open."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._markers = Folder(spark, f"{path}/_commits")
        self.commits = [Commit.named(name) for name in self._markers.names()]

    @property
    def version(self) -> int:
        """The current table version, equal to the number of commits."""
        return len(self.commits)

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(commit.label == label for commit in self.commits)

    def append(self, df: DataFrame, label: str) -> None:
        """Append ``df``, unless this label is already committed."""
        self._commit(df, INCREMENT, label)

    def replace(self, df: DataFrame, label: str) -> None:
        """Replace the table contents with ``df``, unless this label is already committed."""
        self._commit(df, SNAPSHOT, label)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        return self._scan(self._live(version))

    def written_as(self, label: str) -> DataFrame:
        """Read the rows committed with this label."""
        return self._scan([commit for commit in self.commits if commit.label == label])

    def appended_since(self, version: int) -> DataFrame:
        """Read all increments committed after ``version``."""
        return self._scan(
            [commit for commit in self.commits[version:] if commit.kind == INCREMENT]
        )

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{commit.folder}" for commit in commits)
        )

    def _live(self, version: int | None = None) -> list[Commit]:
        commits = self.commits[:version]
        snapshot_index = max(
            (index for index, commit in enumerate(commits) if commit.kind == SNAPSHOT),
            default=0,
        )
        return commits[snapshot_index:]

    def _commit(self, df: DataFrame, kind: str, label: str) -> None:
        if not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"A label may hold only letters, digits, '_' and '-', not {label!r}"
            )
        if self.has(label):
            return
        folder = f"{self.version + 1:010d}.{kind}.{label}.{uuid.uuid4().hex}"
        df.to(StructType.fromDDL(self.schema)).write.parquet(f"{self.path}/{folder}")
        self._markers.touch(folder)
        self.commits.append(Commit.named(folder))


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, where a merge writes only the incoming rows.

    ``combine`` reduces each key's rows to one and must be order-independent, e.g. a sum or the latest
    change. Reads apply it to the keys that have increments, and after ``max_increments`` merges
    the table is compacted into a new snapshot. Keys must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame, Sequence[str]], DataFrame],
        max_increments: int = 64,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.combine = combine
        self.max_increments = max_increments

    def merge(self, df: DataFrame, label: str) -> None:
        """Merge ``df`` into the table, unless this label is already committed."""
        self.append(self.combine(df, self.keys), label)
        if (
            sum(commit.kind == INCREMENT for commit in self._live())
            >= self.max_increments
        ):
            self.replace(self.read(), f"folded-{self.version}")

    def read(self, version: int | None = None) -> DataFrame:
        """Read one row per key as of ``version``, defaulting to the latest."""
        live_commits = self._live(version)
        if len(live_commits) <= 1:
            return self._scan(live_commits)
        base = self._scan(live_commits[:1])
        increments = self._scan(live_commits[1:])
        changed_keys = increments.select(self.keys)
        rows_to_merge = base.join(changed_keys, self.keys, "left_semi").unionByName(
            increments
        )
        unchanged_rows = base.join(changed_keys, self.keys, "left_anti")
        return unchanged_rows.unionByName(
            self.combine(rows_to_merge, self.keys)
        ).select(base.columns)
