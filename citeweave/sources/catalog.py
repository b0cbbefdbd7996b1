"""Schemas and readers for the Parquet catalog of papers and citations."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

PAPER_SCHEMA = "paper_id string, pub_year int, title string, authors string, journal string, abstract string"
PAPER_COLUMNS = ("paper_id", "pub_year", "title", "authors", "journal", "abstract")
PAIR_SCHEMA = "src string, dst string"
LABELED_PAIR_SCHEMA = f"{PAIR_SCHEMA}, label int"
CHANGE_SCHEMA = (
    "change_id bigint, changed_at timestamp, received_at timestamp, op string"
)

SCHEMAS = {
    "papers": PAPER_SCHEMA,
    "train_pairs": LABELED_PAIR_SCHEMA,
    "test_pairs": PAIR_SCHEMA,
    "citations": PAIR_SCHEMA,
    "stop_words": "word string",
    "paper_lines": "line string",
    "train_lines": "line string",
    "test_lines": "line string",
    "citation_lines": "line string",
    "paper_changes": f"{CHANGE_SCHEMA}, {PAPER_SCHEMA}",
    "citation_changes": f"{CHANGE_SCHEMA}, {PAIR_SCHEMA}",
}

MAX_STOP_WORDS = 100_000


@dataclass(frozen=True)
class Catalog:
    """Reader for the tables in ``SCHEMAS``, each a file or directory named ``<table>.parquet`` under ``folder``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream, processing existing files first and then new ones as they arrive."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source treats a plain path as a directory; a glob can also match a single file.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")

    @property
    def papers(self) -> DataFrame:
        """One row per paper; only ``paper_id`` is guaranteed to be non-null and unique."""
        return self.table("papers")

    @property
    def train_pairs(self) -> DataFrame:
        """Raw training pairs of papers, labeled 1 (linked) or 0."""
        return self.table("train_pairs")

    @property
    def test_pairs(self) -> DataFrame:
        """Raw candidate pairs of papers to classify."""
        return self.table("test_pairs")

    @property
    def citations(self) -> DataFrame:
        """The ground-truth network, where ``src`` cites ``dst``. Use it to evaluate predictions, never as their input."""
        return self.table("citations")

    @property
    def paper_changes(self) -> DataFrame:
        """The change log of subsequent paper upserts and deletes."""
        return self.table("paper_changes")

    @cached_property
    def stop_words(self) -> tuple[str, ...]:
        """The sorted stop words. They are embedded in query plans, so the list must stay small."""
        rows = self.table("stop_words").take(MAX_STOP_WORDS + 1)
        if len(rows) > MAX_STOP_WORDS:
            raise ValueError(
                f"The stop word table has more than {MAX_STOP_WORDS} rows."
            )
        return tuple(sorted(row.word for row in rows))
