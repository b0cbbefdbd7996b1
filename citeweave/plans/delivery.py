"""Queries that read, validate and process the four raw files stored in the catalog as tables of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.functions.columns import parse_int
from citeweave.functions.metrics import CONFUSION_CELLS
from citeweave.jobs import classify, discover, ingest
from citeweave.runtime import releases_scratch, store_path
from citeweave.sources import text_files
from citeweave.sources.catalog import Catalog
from citeweave.sources.text_files import restore_source_files, restore_file


def read_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw paper file into six typed columns."""
    return text_files.read_papers(
        spark, restore_file(Catalog(spark, data_dir), "paper_lines")
    )


def read_labeled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw training file into source, target and label columns."""
    return text_files.read_labeled_pairs(
        spark, restore_file(Catalog(spark, data_dir), "train_lines")
    )


def read_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw test file as unlabelled pairs with their pair keys."""
    return text_files.read_candidate_pairs(
        spark, restore_file(Catalog(spark, data_dir), "test_lines")
    )


def read_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw citation file into source and target columns, flagging comment lines."""
    return text_files.read_citations(
        spark, restore_file(Catalog(spark, data_dir), "citation_lines")
    )


def cast_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw year and label with its parsed integer value, which is null if parsing fails."""
    catalog = Catalog(spark, data_dir)
    papers = text_files.read_paper_fields(spark, restore_file(catalog, "paper_lines"))
    lines = catalog.table("train_lines").filter(
        ~text_files.is_blank_line(F.col("line"))
    )
    labels = text_files.parse_pair_lines(lines, text_files.PAIR_SEPARATOR).selectExpr(
        "'label'", "get(fields, 2)"
    )
    years = papers.selectExpr("'pub_year' AS field", "pub_year AS text")
    return years.union(labels).withColumn("value", parse_int("text"))


def ingest_delivery(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load valid lines into typed tables, quarantine the rest, and count lines per outcome."""
    files = restore_source_files(Catalog(spark, data_dir))
    return ingest.ingest_delivery(spark, files, store_path(spark, store, "ingested"))


@releases_scratch
def classify_links_job(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Run the classification job on the raw files: train a random forest, classify the test pairs and report F1."""
    catalog = Catalog(spark, data_dir)
    files = restore_source_files(catalog)
    output_path = store_path(spark, store, "predictions")
    report = classify.classify_links(spark, files, output_path, catalog.stop_words)
    return report.select(
        "train_rows", "test_rows", "actual_links", *CONFUSION_CELLS, "weighted_f1"
    )


@releases_scratch
def discover_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the discovery job on the raw files: link similar titles within year clusters and report F1."""
    catalog = Catalog(spark, data_dir)
    return discover.discover_links(
        spark,
        restore_file(catalog, "paper_lines"),
        restore_file(catalog, "citation_lines"),
    )
