"""Incremental maintenance of a stored catalog, its text weights and its discovered links.

:class:`PaperStore` commits a new version whenever a merge modifies it. The derived stores label each
write with the catalog version it reflects and refresh by processing only the papers changed since.
Every step is therefore idempotent and can be safely rerun or resumed after an interruption.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.functions import vectors
from citeweave.operators.changes import CHANGE_ORDER, latest, as_initial_changes
from citeweave.operators.discovery import TitleRule
from citeweave.operators.joins import attach_endpoints, union_with_source
from citeweave.operators.tfidf import (
    BUCKETS,
    STORED_WEIGHTS_SCHEMA,
    TermHasher,
    TextWeights,
)
from citeweave.operators.titles import encode_buckets, universal_buckets
from citeweave.runtime import materialize, materialize_and_count, scratch_scope
from citeweave.sources.catalog import PAIR_SCHEMA, PAPER_COLUMNS, PAPER_SCHEMA
from citeweave.sources.stored import KeyedTable, StoredTable

_VERSION_LABEL = "catalog-"


class PaperStore:
    """A versioned catalog that stores the latest change record for each paper.

    Deletes are retained as tombstones, so a late-arriving older upsert cannot restore a deleted paper.
    """

    SCHEMA = f"{PAPER_SCHEMA}, op string, changed_at timestamp, change_id bigint"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.table = KeyedTable(spark, path, self.SCHEMA, ["paper_id"], latest)

    @property
    def version(self) -> int:
        """The current version, which increases with every change to the catalog."""
        return self.table.version

    def load(self, papers: DataFrame) -> None:
        """Write the initial snapshot, unless the table is already initialised."""
        if not self.version:
            self.table.replace(as_initial_changes(papers, "upsert"), "start")

    def merge(self, changes: DataFrame) -> int:
        """Merge the upserts and deletes that are newer than the stored records, and return their count."""
        latest_changes = latest(
            changes.filter("op IN ('upsert', 'delete')"), ["paper_id"]
        )
        order_key = F.struct(*CHANGE_ORDER)
        applied = (
            self.table.read()
            .filter("change_id IS NOT NULL")
            .select("paper_id", order_key.alias("applied"))
        )
        is_newer = F.col("applied").isNull() | (order_key > F.col("applied"))
        with scratch_scope():
            new_changes, count = materialize_and_count(
                latest_changes.join(applied, "paper_id", "left").filter(is_newer)
            )
            if count:
                self.table.merge(new_changes.drop("applied"), f"changes-{self.version}")
        return count

    def papers(self, version: int | None = None) -> DataFrame:
        """Return the non-deleted papers as of ``version`` (default: latest), each with its ``last_change_id``."""
        active_papers = self.table.read(version).filter("op = 'upsert'")
        return active_papers.select(
            *PAPER_COLUMNS, F.col("change_id").alias("last_change_id")
        )

    def changes_since(self, version: int) -> DataFrame:
        """Return the latest change record for each paper changed after ``version``."""
        return latest(self.table.appended_since(version), ["paper_id"])

    def changed_since(self, version: int) -> DataFrame:
        """Return the distinct ``paper_id`` values of all changes merged after ``version``."""
        return self.table.appended_since(version).select("paper_id").distinct()


class WeightStore:
    """Incrementally maintained document frequencies for a :class:`PaperStore`."""

    def __init__(
        self, catalog: PaperStore, path: str, hasher: TermHasher, fields: Sequence[str]
    ) -> None:
        self.catalog = catalog
        self.hasher = hasher
        self.fields = fields
        self.table = StoredTable(catalog.spark, path, STORED_WEIGHTS_SCHEMA)

    def refresh(self) -> TextWeights:
        """Sync with the catalog. After the initial fit, only changed papers' old and new texts are tokenised."""
        synced_version = _get_synced_version(self.table)
        if synced_version is None:
            weights = TextWeights.fit(self.catalog.papers(), self.hasher, self.fields)
        else:
            weights = TextWeights.from_stored(self.table.read())
            if weights.hasher != self.hasher or set(weights.fields) != set(self.fields):
                raise ValueError(
                    f"{self.table.path} holds weights for other stop words, buckets or fields."
                )
            if synced_version != self.catalog.version:
                changed_ids = self.catalog.changed_since(synced_version)
                weights = weights.updated(
                    self._fit_some(changed_ids, synced_version),
                    self._fit_some(changed_ids, self.catalog.version),
                )
        self.table.replace(
            weights.to_stored(self.catalog.spark),
            _format_version_label(self.catalog.version),
        )
        return weights

    def _fit_some(self, paper_ids: DataFrame, version: int) -> TextWeights:
        papers = self.catalog.papers(version).join(paper_ids, "paper_id", "left_semi")
        return TextWeights.fit(papers, self.hasher, self.fields)


class LinkStore:
    """The distinct links that a :class:`TitleRule` discovers in a :class:`PaperStore`.

    A store must always be opened with the same rule and bucket count.
    """

    SCHEMA = f"{PAIR_SCHEMA}, status string, catalog_version int"
    TITLE_SCHEMA = (
        "paper_id string, pub_year int, buckets array<int>, catalog_version int"
    )

    def __init__(
        self,
        catalog: PaperStore,
        path: str,
        rule: TitleRule | None = None,
        buckets: int = BUCKETS,
    ) -> None:
        self.catalog = catalog
        self.rule = rule or TitleRule()
        self.hasher = TermHasher(buckets=buckets)
        latest_by_version = partial(latest, order=["catalog_version"])
        self.table = KeyedTable(
            catalog.spark,
            f"{path}/links",
            self.SCHEMA,
            ["src", "dst"],
            latest_by_version,
        )
        self.titles = KeyedTable(
            catalog.spark,
            f"{path}/titles",
            self.TITLE_SCHEMA,
            ["paper_id"],
            latest_by_version,
        )
        self.title_weights = StoredTable(
            catalog.spark, f"{path}/title_weights", STORED_WEIGHTS_SCHEMA
        )

    def links(self) -> DataFrame:
        """Return the current links as ``src, dst``."""
        return self.table.read().filter("status = 'added'").select("src", "dst")

    def refresh(self) -> DataFrame:
        """Sync with the catalog and return the links added or removed by this call as ``src, dst, status``.

        After the first call, only the changed papers' titles are tokenised and matched.
        """
        synced_version = _get_synced_version(self.table)
        current_version = self.catalog.version
        start_version = self.table.version
        if synced_version != current_version:
            with scratch_scope():
                link_changes = self._difference(synced_version).withColumn(
                    "catalog_version", F.lit(current_version)
                )
                self.table.merge(link_changes, _format_version_label(current_version))
        return self.table.appended_since(start_version).select("src", "dst", "status")

    def _title_buckets(self) -> DataFrame:
        """Refresh and return the stored ``buckets`` of all titles. Deleted papers get null and are not returned."""
        synced_version = _get_synced_version(self.titles)
        current_version = self.catalog.version
        papers = (
            self.catalog.table.read()
            if synced_version is None
            else self.catalog.changes_since(synced_version)
        )
        term_counts = self.hasher.count(
            papers.select("paper_id", "pub_year", "op", "title"), ["title"]
        )
        buckets = F.when(
            F.col("op") == "upsert", vectors.indices("title_counts")
        ).alias("buckets")
        self.titles.merge(
            term_counts.select(
                "paper_id",
                "pub_year",
                buckets,
                F.lit(current_version).alias("catalog_version"),
            ),
            _format_version_label(current_version),
        )
        return materialize(
            self.titles.read().filter("buckets IS NOT NULL").drop("catalog_version")
        )

    def _difference(self, synced_version: int | None) -> DataFrame:
        title_buckets = self._title_buckets()
        weights = TextWeights.from_buckets(
            title_buckets, self.hasher, {"title": F.col("buckets")}
        )
        self.title_weights.replace(
            weights.to_stored(self.catalog.spark),
            _format_version_label(self.catalog.version),
        )
        titles = encode_buckets(title_buckets, weights)
        if synced_version is None:
            return self.rule.distinct_links(titles).withColumn("status", F.lit("added"))

        # A change in the universal buckets affects every title's term set, so it requires a full recompute.
        old_weights = TextWeights.from_stored(
            self.title_weights.written_as(_format_version_label(synced_version))
        )
        if universal_buckets(old_weights) != universal_buckets(weights):
            old_links = self.links()
            new_links = self.rule.distinct_links(titles)
        else:
            changed_ids = self.catalog.changed_since(synced_version)
            flagged_links = attach_endpoints(
                self.links(), changed_ids.withColumn("changed", F.lit(True)), "left"
            )
            old_links = flagged_links.filter("src_changed OR dst_changed")
            new_links = self.rule.links_touching(
                titles.join(changed_ids, "paper_id", "left_semi"), titles
            )
        return (
            union_with_source("side", before=old_links, after=new_links)
            .groupBy("src", "dst")
            .agg(F.expr("sum(if(side = 'after', 1, -1)) AS gain"))
            .filter("gain <> 0")
            .selectExpr("src", "dst", "if(gain > 0, 'added', 'removed') AS status")
        )


def _format_version_label(catalog_version: int) -> str:
    return f"{_VERSION_LABEL}{catalog_version}"


def _get_synced_version(table: StoredTable) -> int | None:
    """Return the catalog version that a derived table was last synced to, or None if it never was."""
    labels = [
        commit.label
        for commit in table.commits
        if commit.label.startswith(_VERSION_LABEL)
    ]
    return int(labels[-1].removeprefix(_VERSION_LABEL)) if labels else None
