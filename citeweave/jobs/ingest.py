"""Ingestion job: validate a delivery, load valid rows into typed tables and quarantine the rest.

Each line is assigned the first outcome that applies: ``blank``, ``comment``, ``malformed``, ``unknown_paper``,
``self_pair``, ``repeat`` or ``accepted``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.operators.joins import (
    attach_endpoints,
    lookup,
    union_all,
    union_with_source,
)
from citeweave.runtime import run_concurrently, materialize, scratch_scope
from citeweave.sources import text_files
from citeweave.sources.catalog import SCHEMAS
from citeweave.sources.stored import StoredTable
from citeweave.sources.text_files import (
    CITATION_SEPARATOR,
    COMMENT_PREFIX,
    PAIR_SEPARATOR,
    Delivery,
)

# Target table for each source's accepted rows.
TARGET_TABLES = {
    "paper_lines": "papers",
    "train_lines": "train_pairs",
    "test_lines": "test_pairs",
    "citation_lines": "citations",
}
QUARANTINE = "quarantine"
QUARANTINE_SCHEMA = "source_table string, outcome string, line string"


def open_tables(spark: SparkSession, base_path: str) -> dict[str, StoredTable]:
    """Return the four typed tables and the quarantine table under ``base_path``, keyed by name."""
    schemas = {name: SCHEMAS[name] for name in TARGET_TABLES.values()} | {
        QUARANTINE: QUARANTINE_SCHEMA
    }
    return {
        name: StoredTable(spark, f"{base_path}/{name}", schema)
        for name, schema in schemas.items()
    }


def ingest_delivery(
    spark: SparkSession, files: Delivery, base_path: str, delivery_id: str = "delivery"
) -> DataFrame:
    """Load a delivery into the tables under ``base_path`` and count its lines per source and outcome.

    Each delivery is validated independently of earlier ones. Writes are idempotent per table and
    ``delivery_id``, so rerunning an interrupted load writes only what is missing. The counts are read
    back from the stored tables.
    """
    tables = open_tables(spark, base_path)
    if not all(table.has(delivery_id) for table in tables.values()):
        with scratch_scope():
            target_dfs = _build_target_dataframes(spark, files)
            run_concurrently(
                spark,
                lambda name: tables[name].append(target_dfs[name], delivery_id),
                tables,
            )

    stored = {name: table.written_as(delivery_id) for name, table in tables.items()}
    accepted = union_with_source(
        "source_table",
        **{source: stored[name].select() for source, name in TARGET_TABLES.items()},
    )
    return (
        union_all(
            [stored[QUARANTINE], accepted.withColumn("outcome", F.lit("accepted"))]
        )
        .groupBy("source_table", "outcome")
        .agg(F.count("*").alias("line_count"))
    )


def _build_target_dataframes(
    spark: SparkSession, files: Delivery
) -> dict[str, DataFrame]:
    is_accepted = F.col("outcome") == "accepted"
    papers = _validate_papers(text_files.read_lines(spark, files.papers))
    pairs = _validate_pairs(spark, files, papers.filter(is_accepted))
    target_dfs = {QUARANTINE: union_all([papers, pairs]).filter(~is_accepted)}
    for source, name in TARGET_TABLES.items():
        validated = papers if name == "papers" else pairs
        target_dfs[name] = validated.filter(
            is_accepted & (F.col("source_table") == source)
        )
    return target_dfs


def _validate_papers(lines: DataFrame) -> DataFrame:
    well_formed = F.col("paper_id").isNotNull() & F.col("pub_year").isNotNull()
    return _mark_duplicates(
        _with_validation_outcome(
            text_files.parse_paper_lines(lines), "paper_lines", well_formed
        ),
        ["paper_id"],
    )


def _validate_pairs(
    spark: SparkSession, files: Delivery, papers: DataFrame
) -> DataFrame:
    def read_and_validate(
        source: str, path: str, separator: str, has_expected_fields: Column
    ) -> DataFrame:
        rows = text_files.parse_pair_lines(
            text_files.read_lines(spark, path), separator
        )
        return _with_validation_outcome(
            rows, source, has_expected_fields & ~F.array_contains("fields", "")
        ).drop("fields")

    has_two_ids = F.size("fields") == 2
    has_two_ids_and_label = (F.size("fields") == 3) & F.get("fields", 2).isin("0", "1")
    pairs = union_all(
        [
            read_and_validate(
                "train_lines", files.train, PAIR_SEPARATOR, has_two_ids_and_label
            ),
            read_and_validate("test_lines", files.test, PAIR_SEPARATOR, has_two_ids),
            read_and_validate(
                "citation_lines", files.citations, CITATION_SEPARATOR, has_two_ids
            ),
        ]
    )
    outcome = (
        F.when(F.col("outcome").isNotNull(), F.col("outcome"))
        .when(
            F.col("src_known").isNull() | F.col("dst_known").isNull(), "unknown_paper"
        )
        .when(F.col("src") == F.col("dst"), "self_pair")
    )
    joined = attach_endpoints(
        pairs, papers.select("paper_id", F.lit(True).alias("known")), "left"
    )
    return _mark_duplicates(
        joined.withColumn("outcome", outcome).select(pairs.columns),
        ["source_table", "line"],
    )


def _with_validation_outcome(
    parsed_lines: DataFrame, source: str, well_formed: Column
) -> DataFrame:
    """Add ``source_table`` and the ``outcome`` of line-level validation, which is null if the line passes."""
    rejection_reason = (
        F.when(text_files.is_blank_line(F.col("line")), "blank")
        .when(F.col("line").startswith(COMMENT_PREFIX), "comment")
        .when(~well_formed, "malformed")
    )
    return parsed_lines.withColumns(
        {"source_table": F.lit(source), "outcome": rejection_reason}
    )


def _mark_duplicates(lines: DataFrame, key_cols: list[str]) -> DataFrame:
    """Among lines with no outcome yet, accept the lexicographically first per key and mark the rest ``repeat``.

    Only duplicated keys are resolved, so the line text of a duplicate-free delivery is never shuffled.
    The first line is found with a partially aggregated minimum, so a hot key cannot overload a single task.
    """
    numbered = materialize(lines.withColumn("number", F.monotonically_increasing_id()))
    valid_lines = numbered.filter("outcome IS NULL")
    duplicate_keys = materialize(
        valid_lines.groupBy(key_cols).count().filter("count > 1")
    )
    first_row_ids = materialize(
        lookup(valid_lines, duplicate_keys, key_cols, "left_semi")
        .groupBy(key_cols)
        .agg(F.min_by("number", F.struct("line", "number")).alias("first"))
    )
    outcome = F.when(F.col("number") != F.col("first"), "repeat").otherwise("accepted")
    result = lookup(numbered, first_row_ids, key_cols, "left").withColumn(
        "outcome", F.coalesce("outcome", outcome)
    )
    return result.select(lines.columns)
