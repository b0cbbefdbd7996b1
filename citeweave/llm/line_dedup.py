"""Cross-document line deduplication, for boilerplate such as menus, footers and licence notices.

Aggregations and joins use only line hashes and positions. Each text is shuffled once, to join it with
its dropped line positions, and is then rebuilt within its own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.llm.columns import (
    WHITESPACE,
    PassthroughColumns,
    ascii_lower,
    named,
    text_of,
)
from citeweave.operators.joins import lookup
from citeweave.runtime import drop_scratch_tables, materialize

# 96 bits combined: the probability of any collision among a trillion distinct lines is below 1e-5.
LINE_HASH_COLUMNS = ["hash_64", "hash_32"]


def remove_repeated_lines(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_documents: int = 2,
    min_length: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Drop lines that occur in at least ``min_documents`` documents.

    Lines are split on ``\\n`` and normalized for comparison by trimming ASCII whitespace and lowercasing A-Z.
    Lines shorter than ``min_length`` code points after trimming are always kept. With ``keep_first``, all
    copies of a line are kept in the document with the smallest id that contains it. Adds ``n_lines``,
    ``n_dropped``, ``dropped_lines`` (0-based positions) and ``kept_text`` (the remaining lines, unmodified
    and joined by ``\\n``).

    A null or empty text is treated as one empty line. Rows with the same id count as one document, but each
    gets its own result. The same applies to rows with a null id, which sorts last.
    """
    text = text_of(text_column)
    passthrough = PassthroughColumns(
        documents, id=named(id_column), digest=F.xxhash64(text), text=text
    )
    lines = materialize(_explode_and_hash_lines(passthrough.rows, min_length))
    duplicate_hashes = (
        lines.groupBy(LINE_HASH_COLUMNS)
        .agg(
            F.count_distinct(F.struct("id")).alias("documents"),
            F.min("id").alias("first_id"),
        )
        .filter(F.col("documents") >= min_documents)
    )
    lines_to_drop = lookup(lines, duplicate_hashes, LINE_HASH_COLUMNS)
    if keep_first:
        lines_to_drop = lines_to_drop.filter("NOT id <=> first_id")
    row_key = F.struct("id", "digest").alias("row")
    dropped_positions = materialize(
        lines_to_drop.groupBy(row_key).agg(
            F.sort_array(F.collect_set("position")).alias("dropped_lines")
        )
    )
    drop_scratch_tables(lines)

    all_lines = F.split("text", "\n")
    deduplicated = (
        lookup(passthrough.rows.select("*", row_key), dropped_positions, "row", "left")
        .withColumn("dropped_lines", F.coalesce("dropped_lines", F.array()))
        .withColumns(
            {
                "n_lines": F.size(all_lines).cast("long"),
                "n_dropped": F.size("dropped_lines").cast("long"),
                "kept_text": _join_lines_excluding(all_lines, F.col("dropped_lines")),
            }
        )
    )
    return passthrough.restore(
        deduplicated, "n_lines", "n_dropped", "dropped_lines", "kept_text"
    )


def _explode_and_hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    trimmed = F.btrim("line", F.lit(WHITESPACE))
    return (
        texts.select(
            "id",
            "digest",
            F.posexplode_outer(F.split("text", "\n")).alias("position", "line"),
        )
        .filter(F.length(trimmed) >= min_length)
        .withColumn("key", ascii_lower(trimmed))
        .select(
            "id",
            "digest",
            "position",
            F.xxhash64("key").alias("hash_64"),
            F.hash("key").alias("hash_32"),
        )
    )


def _join_lines_excluding(lines: Column, positions: Column) -> Column:
    """Concatenate ``lines`` in linear time, skipping ``positions``, which must be sorted ascending.

    Avoids lambdas that capture another lambda's variable: Spark 4.1 cannot pass such expressions to a Python UDF.
    """

    def build_mask_segment(position: Column, index: Column) -> Column:
        previous = F.coalesce(F.get(positions, index - 1), F.lit(-1))
        return F.concat(
            F.array_repeat(F.lit(False), position - previous - 1), F.lit([True])
        )

    drop_mask = F.flatten(F.transform(positions, build_mask_segment))
    return F.concat_ws(
        "\n",
        F.zip_with(
            lines, drop_mask, lambda line, drop: F.when(drop, None).otherwise(line)
        ),
    )
