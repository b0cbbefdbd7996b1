"""Readers and writers for the four headerless source text files.

Readers use explicit schemas, keep IDs as strings and skip blank lines. Fields that cannot be
parsed become null; validation is left to :mod:`citeweave.jobs.ingest`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.functions.columns import parse_int
from citeweave.functions.pairs import pair_key
from citeweave.runtime import run_concurrently, scratch_path
from citeweave.sources.catalog import PAPER_COLUMNS, Catalog

PAIR_SEPARATOR = " "
CITATION_SEPARATOR = "\t"
COMMENT_PREFIX = "#"

PAPER_FIELDS = ", ".join(f"{name} string" for name in PAPER_COLUMNS)
PAPER_CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": "\\",
    "mode": "PERMISSIVE",
}
# Spark's CSV parser fails above this many fields, so long lines are truncated to the declared fields before parsing.
PARSER_MAX_FIELDS = 20_480
_CSV_FIELD = r'(?:"(?:[^"\\]++|\\"|\\[^"\\])*+"|[^,"]*+)'
_DECLARED_FIELDS = rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD}){{0,{len(PAPER_COLUMNS) - 1}}}"

# Maps each source file to the catalog table that archives its raw lines.
LINE_TABLES = {
    "papers": "paper_lines",
    "train": "train_lines",
    "test": "test_lines",
    "citations": "citation_lines",
}


@dataclass(frozen=True)
class Delivery:
    """Paths to the four source files. Each may be a file, a directory or a glob pattern."""

    papers: str
    train: str
    test: str
    citations: str


def is_blank_line(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces and tabs."""
    return ~line.rlike(r"[^ \t]")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file into a ``line`` column, including blank lines."""
    return spark.read.text(path).toDF("line")


def read_paper_fields(spark: SparkSession, path: str) -> DataFrame:
    """Read the paper CSV as six string columns. Empty and missing fields are null, and extra fields are ignored.

    Lines containing only spaces and control characters are skipped.
    """
    lines = read_lines(spark, path).filter(F.col("line").rlike(r"[^\x00-\x20]"))
    return lines.select(_paper_fields(F.col("line")).alias("paper")).select("paper.*")


def read_papers(spark: SparkSession, path: str) -> DataFrame:
    """Read the paper CSV as ``paper_id, pub_year, title, authors, journal, abstract``."""
    return read_paper_fields(spark, path).withColumn("pub_year", parse_int("pub_year"))


def parse_paper_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into the columns of :func:`read_papers`, keeping the input columns."""
    parsed = lines.withColumn("paper", _paper_fields(F.col("line")))
    return parsed.select(*lines.columns, "paper.*").withColumn(
        "pub_year", parse_int("pub_year")
    )


def _paper_fields(line: Column) -> Column:
    within_limit = F.octet_length(line) < PARSER_MAX_FIELDS
    csv_line = F.when(within_limit, line).otherwise(
        F.regexp_extract(line, _DECLARED_FIELDS, 0)
    )
    return F.from_csv(csv_line, PAPER_FIELDS, PAPER_CSV_OPTIONS)


def parse_pair_lines(lines: DataFrame, separator: str) -> DataFrame:
    """Parse each ``line`` into ``fields``, ``src``, ``dst`` and ``label``, keeping the input columns.

    Consecutive separators produce an empty field. Missing fields are null.
    """
    return lines.withColumn("fields", F.split("line", separator)).withColumns(
        {
            "src": F.get("fields", 0),
            "dst": F.get("fields", 1),
            "label": parse_int(F.get("fields", 2)),
        }
    )


def _read_pairs(spark: SparkSession, path: str, separator: str) -> DataFrame:
    return parse_pair_lines(
        read_lines(spark, path).filter(~is_blank_line(F.col("line"))), separator
    )


def read_labeled_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read the space-separated training file as ``src, dst, label``."""
    return _read_pairs(spark, path, PAIR_SEPARATOR).select("src", "dst", "label")


def read_candidate_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read the space-separated test file as ``src, dst, label, pair_id``; the label is normally null."""
    return read_labeled_pairs(spark, path).withColumn("pair_id", pair_key())


def read_citations(spark: SparkSession, path: str) -> DataFrame:
    """Read the tab-separated citation file as ``src, dst, is_comment``, including comments and duplicates."""
    is_comment = F.col("line").startswith(COMMENT_PREFIX).alias("is_comment")
    return _read_pairs(spark, path, CITATION_SEPARATOR).select("src", "dst", is_comment)


def write_pairs(pairs: DataFrame, path: str) -> None:
    """Write all columns to a new directory in the space-separated format that the pair readers expect."""
    pairs.select(F.concat_ws(PAIR_SEPARATOR, *pairs.columns)).write.text(path)


def restore_file(catalog: Catalog, table: str) -> str:
    """Restore a source text file from its table of archived lines and return its path."""
    path = scratch_path(catalog.spark, table)
    catalog.table(table).write.text(path)
    return path


def restore_source_files(catalog: Catalog) -> Delivery:
    """Restore all four archived files."""
    paths = run_concurrently(
        catalog.spark, lambda table: restore_file(catalog, table), LINE_TABLES.values()
    )
    return Delivery(**dict(zip(LINE_TABLES, paths)))
