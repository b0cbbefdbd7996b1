"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output, and the directory of the input tables.
Its output is materialized as Parquet, so losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeweave.llm.columns import PassthroughColumns, named
from citeweave.llm.decontamination import drop_contaminated
from citeweave.llm.mixing import mix_sources
from citeweave.llm.quality import drop_low_quality
from citeweave.llm.queries import SHARD_COUNT, read_table, stepped_weights
from citeweave.llm.sharding import assign_shards
from citeweave.llm.simhash import drop_near_duplicates
from citeweave.runtime import drop_scratch_tables, materialize_with_cleanup


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule. Null and empty texts are dropped."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of SimHash near-duplicates, choosing the smallest id."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so that every source, including null, reaches its target weight."""
    passthrough = PassthroughColumns(
        docs, doc_id=named("doc_id"), text=named("text"), source=named("source")
    )
    return passthrough.restore(mix_sources(passthrough.rows, stepped_weights))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``size``, ``shard`` and ``slot`` columns for every row, including duplicates."""
    return assign_shards(docs, SHARD_COUNT)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. The result is empty if every document is dropped."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = materialize_with_cleanup(stage, spark, docs, sf_dir)
        drop_scratch_tables(docs)
        docs = result
    return docs
