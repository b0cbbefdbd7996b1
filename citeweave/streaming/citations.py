"""Tables maintained incrementally from a stream of citation adds and removes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citeweave.functions.columns import utc_date
from citeweave.operators.changes import (
    daily_citation_counts,
    latest,
    summed,
    as_initial_changes,
)
from citeweave.operators.discovery import TitleRule
from citeweave.operators.links import is_valid_citation
from citeweave.operators.titles import title_sets
from citeweave.sources.stored import KeyedTable
from citeweave.streaming.running import start_foreach_batch, start_deduplicated_stream

_ADD_OR_REMOVE = "op IN ('add', 'remove')"


class CitationNetwork:
    """The latest change per directed pair. Removes are kept as tombstones, so a stale add cannot restore a pair."""

    SCHEMA = "src string, dst string, op string, changed_at timestamp, change_id bigint"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.table = KeyedTable(
            spark, f"{folder}/network", self.SCHEMA, ["src", "dst"], latest
        )

    def start(
        self, changes: DataFrame, citations: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start merging a change stream. ``citations`` is written as the initial snapshot on the first run only."""
        if not self.table.version:
            self.table.replace(
                as_initial_changes(
                    citations.filter(is_valid_citation()).distinct(), "add"
                ),
                "start",
            )
        valid_changes = changes.filter(is_valid_citation()).filter(_ADD_OR_REMOVE)
        return start_foreach_batch(valid_changes, self.table.merge, self.folder, every)

    def read(self) -> DataFrame:
        """Return the current ``src, dst`` pairs with ``last_change_id``, which is null if the pair never changed."""
        return (
            self.table.read()
            .filter("op = 'add'")
            .selectExpr("src", "dst", "change_id AS last_change_id")
        )


class DailyCitations:
    """Counts of adds, removes and late changes per UTC day and cited paper. Late changes are counted by event time."""

    SCHEMA = (
        "change_day date, dst string, adds bigint, removes bigint, late_changes bigint"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.table = KeyedTable(
            spark, f"{folder}/days", self.SCHEMA, ["change_day", "dst"], summed
        )

    def start(self, changes: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start aggregating a change stream into daily counts."""
        valid_changes = changes.filter(f"{_ADD_OR_REMOVE} AND dst IS NOT NULL").drop(
            "src"
        )
        return start_deduplicated_stream(valid_changes, self._add, self.folder, every)

    def read(self) -> DataFrame:
        """Return the current daily counts."""
        return self.table.read()

    def _add(self, batch_df: DataFrame, batch_label: str) -> None:
        self.table.merge(daily_citation_counts(batch_df), batch_label)


class DiscoveryRecall:
    """Recall of the title rule on newly added citations, per UTC day."""

    SCHEMA = "change_day date, adds bigint, checkable bigint, found bigint"

    def __init__(
        self, spark: SparkSession, folder: str, rule: TitleRule | None = None
    ) -> None:
        self.folder = folder
        self.rule = rule or TitleRule()
        self.table = KeyedTable(
            spark, f"{folder}/days", self.SCHEMA, ["change_day"], summed
        )

    def start(
        self, changes: DataFrame, papers: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start evaluating the rule on a change stream against a static catalog."""
        titles = title_sets(papers)

        def evaluate_batch(batch_df: DataFrame, batch_label: str) -> None:
            by_day = self.rule.explain(batch_df, titles).groupBy(
                utc_date("changed_at").alias("change_day")
            )
            counts = by_day.agg(
                F.expr("count(*) AS adds"),
                F.expr(
                    "count_if(reason NOT IN ('unknown_paper', 'self_citation')) AS checkable"
                ),
                F.expr("count_if(reason = 'found') AS found"),
            )
            self.table.merge(counts, batch_label)

        adds = changes.filter("op = 'add'").select(
            "change_id", "changed_at", "src", "dst"
        )
        return start_deduplicated_stream(adds, evaluate_batch, self.folder, every)

    def read(self) -> DataFrame:
        """Return the current daily counts with a ``recall`` column."""
        return self.table.read().withColumn(
            "recall", F.try_divide("found", "checkable")
        )
