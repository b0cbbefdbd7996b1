"""Predefined corpus queries. Each takes a SparkSession and a folder of Parquet tables, and reads the tables in full.

The tables are ``documents`` (``doc_id, text, source``), ``benchmark`` (``item_id, text``) and
``conversations`` (``conv_id, turn, role, text``). Large output values are reported as checksums.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import cycle
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.jvm import file_count
from citeweave.llm.chat import rotate_perspectives
from citeweave.llm.columns import text_of, words
from citeweave.llm.decontamination import find_contamination
from citeweave.llm.language_model import SuffixTreeModel
from citeweave.llm.line_dedup import remove_repeated_lines
from citeweave.llm.mixing import Source, plan_mix
from citeweave.llm.quality import assess_quality
from citeweave.llm.sharding import assign_shards
from citeweave.llm.simhash import near_duplicate_classes
from citeweave.llm.substring_dedup import remove_repeated_passages
from citeweave.llm.token_store import TokenStore
from citeweave.runtime import scratch_path, repartition_if_small

SHARD_COUNT = 24
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from ``folder``, repartitioning it across all cores if it is a single small file."""
    table = spark.read.parquet(f"{folder}/{name}.parquet")
    return repartition_if_small(table) if file_count(table) == 1 else table


def stepped_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the repeating weights 1, 2, 3, 1, 2, 3, ... to the sources in order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark: matched word count, items and spans."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.to_json("spans").alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after line deduplication, which keeps shared lines only in their first document."""
    deduplicated = remove_repeated_lines(read_table(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def stored_token_ids(
    spark: SparkSession,
    folder: str,
    output_path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as grammar-compressed token ids, then read them back and summarize each document.

    The store is written to ``output_path``, which defaults to a scratch directory. ``tokenizer_dir`` is the local
    directory containing the tokenizer file and defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_json = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    ).read_text(encoding="utf-8")
    path = output_path or scratch_path(spark, "tokens")
    store = TokenStore.write(
        read_table(spark, folder, "documents"), path, tokenizer_json, END_OF_DOCUMENT_ID
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot across 24 shards balanced by byte size, co-locating identical texts."""
    documents = read_table(spark, folder, "documents").withColumn(
        "text_crc32", F.crc32(text_of("text"))
    )
    return assign_shards(documents, SHARD_COUNT).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's statistics, whether it is too short or repetitive, and whether it passes all rules."""
    return assess_quality(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed_rules, array('too_short', 'repetitive')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's sampled word count and assigned shards in a mix with stepped source weights."""
    plan = plan_mix(read_table(spark, folder, "documents"), stepped_weights)
    shards = F.array_join(F.col("copies.shard").cast("array<string>"), ",").alias(
        "shards"
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", shards)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under a suffix tree model trained on an 80% split."""
    held_out = (
        (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1).alias("held_out")
    )
    documents = read_table(spark, folder, "documents").select(
        "doc_id", held_out, "text"
    )
    model = SuffixTreeModel.fit(documents.filter("NOT held_out"))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    scored = model.score(documents)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing every 35-word window that occurs more than once in the corpus."""
    deduplicated = remove_repeated_passages(read_table(spark, folder, "documents"))
    kept_sha256 = F.sha2(F.concat_ws(" ", words(F.col("kept_text"))), 256).alias(
        "kept_sha256"
    )
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_sha256)


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render every conversation with each participant in turn as the assistant, including the training spans."""
    return rotate_perspectives(read_table(spark, folder, "conversations"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its component (Hamming distance <= 2 edges)."""
    components = near_duplicate_classes(read_table(spark, folder, "documents"))
    return components.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
