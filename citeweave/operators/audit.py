"""Data quality checks that count input issues the jobs would otherwise silently ignore."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.functions.columns import total
from citeweave.functions.pairs import unordered_pair
from citeweave.functions.text import is_blank, needs_cleaning
from citeweave.operators.joins import (
    attach_endpoints,
    union_with_source,
    fill_missing_keys,
)
from citeweave.runtime import repartition_if_small

EXPECTED_YEARS = (1993, 2003)


def audit_papers(
    papers: DataFrame,
    stop_words: Collection[str],
    year_range: tuple[int, int] = EXPECTED_YEARS,
) -> DataFrame:
    """Count papers, blank fields and uncleaned abstracts per publication year, including null years."""
    fields = {
        "titles": "title",
        "authors": "authors",
        "journals": "journal",
        "abstracts": "abstract",
    }
    in_range = F.coalesce(F.col("pub_year").between(*year_range), F.lit(False))
    return (
        repartition_if_small(papers)
        .groupBy("pub_year", in_range.alias("in_range"))
        .agg(
            F.count("*").alias("paper_count"),
            *(
                F.count_if(is_blank(field)).alias(f"blank_{plural}")
                for plural, field in fields.items()
            ),
            F.count_if(needs_cleaning("abstract", stop_words)).alias(
                "unclean_abstracts"
            ),
        )
    )


def audit_pairs(
    papers: DataFrame,
    train_pairs: DataFrame,
    test_pairs: DataFrame,
    citations: DataFrame,
) -> DataFrame:
    """Count rows per pair table that would be dropped, duplicated, mislabeled or leaked from train to test."""
    tables = {
        "train_pairs": train_pairs,
        "test_pairs": test_pairs,
        "citations": citations,
    }
    pairs = attach_endpoints(
        _pair_counts(tables), papers.selectExpr("paper_id", "true AS known"), "left"
    )
    stack_args = ", ".join(f"'{name}', {name}_rows, {name}_orders" for name in tables)
    unpivoted = pairs.selectExpr(
        "*",
        "src IS NOT NULL AND dst IS NOT NULL AS complete",
        "(src IS NOT NULL AND src_known IS NULL) OR (dst IS NOT NULL AND dst_known IS NULL) AS unknown",
        f"stack({len(tables)}, {stack_args}) AS (source_table, rows, orders)",
    )

    def count_rows_where(condition: str) -> Column:
        return total(F.when(F.expr(condition), F.col("rows")))

    report = unpivoted.groupBy("source_table").agg(
        F.sum("rows").alias("row_count"),
        count_rows_where("NOT complete").alias("null_ids"),
        count_rows_where("unknown").alias("unknown_ids"),
        count_rows_where("src = dst").alias("self_pairs"),
        F.expr("sum(rows - orders) AS repeats"),
        F.expr("sum(rows - zeros - ones) AS bad_labels"),
        F.expr("count_if(complete AND zeros > 0 AND ones > 0) AS disputed_pairs"),
        count_rows_where("complete AND train_pairs_rows > 0").alias("leaked_rows"),
    )
    table_by_metric = {
        "bad_labels": "train_pairs",
        "disputed_pairs": "train_pairs",
        "leaked_rows": "test_pairs",
    }
    return fill_missing_keys(report, source_table=tables).withColumns(
        {
            metric: F.when(F.col("source_table") == table, F.col(metric))
            for metric, table in table_by_metric.items()
        }
    )


def _pair_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, directions and labels per unordered pair.

    ``<table>_rows`` and ``<table>_orders`` count the rows and distinct directions in each table;
    ``zeros`` and ``ones`` count the rows labeled 0 and 1.
    """
    ids = unordered_pair()
    order_bit = F.when(F.col("src").eqNullSafe(ids[0]), 1).otherwise(2)
    counts = [
        F.count_if(F.col("label") == 0).alias("zeros"),
        F.count_if(F.col("label") == 1).alias("ones"),
    ]
    for name in tables:
        in_table = F.col("source_table") == name
        counts.append(F.count_if(in_table).alias(f"{name}_rows"))
        counts.append(
            F.bit_count(
                F.bit_or(F.when(in_table, F.col("order_bit")).otherwise(0))
            ).alias(f"{name}_orders")
        )
    canonical_pairs = union_with_source("source_table", **tables).withColumns(
        {"src": ids[0], "dst": ids[1], "order_bit": order_bit}
    )
    return canonical_pairs.groupBy("src", "dst").agg(*counts)
