"""Tables maintained incrementally from streams of papers and paper changes."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citeweave.functions.sets import jaccard_distance
from citeweave.functions.text import is_blank
from citeweave.operators.changes import arrival_events, references_after_upserts
from citeweave.operators.joins import lookup
from citeweave.operators.set_join import SetIndex, find_matching_rows
from citeweave.operators.tfidf import TermHasher, fit_text_weights
from citeweave.operators.titles import MAX_DISTANCE, encode_titles
from citeweave.operators.vocabulary import word_statistics
from citeweave.runtime import materialize_measured
from citeweave.sources.stored import KeyedTable, StoredTable
from citeweave.streaming.running import start_foreach_batch, start_deduplicated_stream


class WordStatistics:
    """Running ``doc_freq``, ``occurrences`` and ``first_year`` per word in the abstracts, updated every micro-batch."""

    SCHEMA = "word string, doc_freq bigint, occurrences bigint, first_year int"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.table = KeyedTable(
            spark, f"{folder}/words", self.SCHEMA, ["word"], self._combine
        )

    def start(
        self, papers: DataFrame, stop_words: Collection[str], every: str | None = None
    ) -> StreamingQuery:
        """Start aggregating word statistics from a stream of papers."""

        def merge_batch(batch_df: DataFrame, batch_label: str) -> None:
            self.table.merge(word_statistics(batch_df, stop_words), batch_label)

        return start_foreach_batch(papers, merge_batch, self.folder, every)

    def read(self) -> DataFrame:
        """Return the word statistics for all papers processed so far."""
        return self.table.read()

    @staticmethod
    def _combine(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        agg_exprs = (
            "sum(doc_freq) AS doc_freq",
            "sum(occurrences) AS occurrences",
            "min(first_year) AS first_year",
        )
        return df.groupBy(*keys).agg(*map(F.expr, agg_exprs))


class TitleMatches:
    """Matches between each incoming upsert and other catalog papers with similar titles. Blank titles are skipped."""

    SCHEMA = "change_id bigint, match_id string, paper_id string, jaccard_distance double, match_is_older boolean"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.table = StoredTable(spark, f"{folder}/matches", self.SCHEMA)

    def start(
        self,
        changes: DataFrame,
        papers: DataFrame,
        max_distance: float = MAX_DISTANCE,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start matching a stream of paper changes. The static catalog is tokenised and indexed once at startup."""
        columns = ("paper_id", "pub_year", "title")
        has_title = ~is_blank("title")
        catalog_counts, weights = fit_text_weights(
            papers.filter(has_title).select(*columns), TermHasher(), ["title"]
        )

        def build_index(term_counts: DataFrame) -> SetIndex:
            return SetIndex(
                encode_titles(term_counts, weights, keep_universal=True).drop("buckets")
            )

        catalog_index = build_index(catalog_counts)

        def match_batch(batch_df: DataFrame, batch_label: str) -> None:
            pairs = find_matching_rows(
                build_index(weights.hasher.count(batch_df, ["title"])),
                catalog_index,
                max_distance,
            )
            matches = pairs.filter("paper_id_a <> paper_id_b").select(
                F.col("change_id_a").alias("change_id"),
                F.col("paper_id_b").alias("match_id"),
                F.col("paper_id_a").alias("paper_id"),
                jaccard_distance("shared", "combined").alias("jaccard_distance"),
                F.expr("pub_year_b < pub_year_a AS match_is_older"),
            )
            self.table.append(matches, batch_label)

        upserts = changes.filter((F.col("op") == "upsert") & has_title).select(
            "change_id", *columns
        )
        return start_deduplicated_stream(upserts, match_batch, self.folder, every)

    def read(self) -> DataFrame:
        """Return all matches found so far."""
        return self.table.read()


class ReferenceArrivals:
    """Counts of a paper's outgoing citations within 24 hours of each of its upserts.

    Both change logs are persisted in a stored table rather than in stream-stream join state, since either side
    may arrive arbitrarily late. Each micro-batch recomputes only the affected ``(paper_id, day)`` keys.
    """

    EVENT_SCHEMA = (
        "paper_id string, day bigint, moment bigint, change_id bigint, dst string"
    )
    SCHEMA = "change_id bigint, paper_id string, reference_count bigint, first_reference_at timestamp"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.events = StoredTable(spark, f"{folder}/events", self.EVENT_SCHEMA)
        self.table = KeyedTable(
            spark,
            f"{folder}/arrivals",
            self.SCHEMA,
            ["change_id", "paper_id"],
            self._combine,
        )

    def start(
        self,
        paper_changes: DataFrame,
        citation_changes: DataFrame,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start consuming the paper and citation change streams."""
        return start_foreach_batch(
            arrival_events(paper_changes, citation_changes),
            self._update,
            self.folder,
            every,
        )

    def read(self) -> DataFrame:
        """Return one row per processed upsert. A ``reference_count`` of 0 marks a paper that needs link prediction."""
        return self.table.read()

    def _update(self, batch_df: DataFrame, batch_label: str) -> None:
        # Sort by day so that later batches can skip unaffected days using Parquet min/max statistics.
        self.events.append(batch_df.sortWithinPartitions("day"), batch_label)
        batch_keys = (
            self.events.written_as(batch_label).select("paper_id", "day").distinct()
        )
        affected_keys, day_range = materialize_measured(
            batch_keys, first=F.min("day"), last=F.max("day")
        )
        events_df = self.events.read().filter(
            F.col("day").between(day_range["first"], day_range["last"])
        )
        self.table.merge(
            references_after_upserts(
                lookup(events_df, affected_keys, ["paper_id", "day"], "left_semi")
            ),
            batch_label,
        )

    @staticmethod
    def _combine(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge with max and min, since new events can only raise the count or make the first citation earlier."""
        agg_exprs = (
            "max(reference_count) AS reference_count",
            "min(first_reference_at) AS first_reference_at",
        )
        return df.groupBy(*keys).agg(*map(F.expr, agg_exprs))
