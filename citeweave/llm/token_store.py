"""On-disk storage of a corpus as grammar-compressed token ids, with random access.

Documents are range-partitioned and sorted by id. Each task tokenizes its partition and splits it into shards,
and each shard becomes one Parquet row with its own Re-Pair grammar. Writes use Spark's commit protocol,
so task retries leave no orphaned files. A store is a directory with two tables:

* ``shards``: ``part`` (partition id), ``offset`` (the shard's token offset within the partition), ``n_tokens``,
  ``doc_ids``, ``doc_tokens`` (token count per document) and ``grammar`` (see ``Grammar.to_bytes``);
* ``parts``: ``part`` and ``part_start`` (its global token offset). Written last, it marks the store as complete.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm.batches import in_steps, offsets, steps
from citeweave.llm.columns import named, exclusive_running_sum, text_of
from citeweave.llm.grammar import Grammar
from citeweave.llm.tokenizing import Encoder

SHARD_SCHEMA = "part long, offset long, n_tokens long, doc_ids array<{id_type}>, doc_tokens array<long>, grammar binary"
ID_BYTES = 4
# Batch several shards per encoder call, since each distinct word is looked up only once per call.
SHARDS_PER_ENCODING = 10


@dataclass(frozen=True)
class TokenStore:
    """The token store at ``path``. Read methods return token ids as bytes: little-endian unsigned 32-bit integers."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        path: str,
        tokenizer_definition: str,
        eos_token_id: int,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        shard_bytes: int = 1 << 20,
    ) -> TokenStore:
        """Tokenize each text, append ``eos_token_id`` and write the tokens to a new ``path``, by ascending document id.

        ``tokenizer_definition`` is the content of a ``tokenizers`` JSON file. A shard holds whole documents,
        up to about ``shard_bytes`` of text. Null or empty text yields only the EOS token. Null ids sort last, and
        rows with duplicate ids are all stored, ordered by text hash. Other columns are not stored.
        """
        spark = documents.sparkSession
        # Python workers reuse broadcast values across tasks, which preserves the encoder's cache.
        worker_state = spark.sparkContext.broadcast(
            {"definition": tokenizer_definition}
        )

        def compress_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            state = worker_state.value
            partition_id = TaskContext.get().partitionId()
            offset = 0
            if "encoder" not in state:
                state["encoder"] = Encoder(state["definition"])
            for doc_ids, token_ids, bounds in _encode_shards(
                batches, state["encoder"], shard_bytes
            ):
                token_ids = np.insert(
                    token_ids.astype(np.uint32), bounds[1:], eos_token_id
                )
                yield pa.record_batch(
                    {
                        "part": [partition_id],
                        "offset": [offset],
                        "n_tokens": [len(token_ids)],
                        "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                        "doc_tokens": [np.diff(bounds) + 1],
                        "grammar": [Grammar.compress(token_ids).to_bytes()],
                    }
                )
                offset += len(token_ids)

        text = text_of(text_column)
        texts = documents.select(named(id_column), F.xxhash64(text), text).toDF(
            "id", "digest", "text"
        )
        sort_keys = [F.asc_nulls_last("id"), "digest"]
        schema = SHARD_SCHEMA.format(id_type=texts.schema["id"].dataType.simpleString())
        shards = (
            texts.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(compress_partition, schema)
        )
        shards.write.option("parquet.enable.dictionary", False).parquet(
            f"{path}/shards"
        )

        parts = (
            spark.read.parquet(f"{path}/shards")
            .groupBy("part")
            .agg(F.sum("n_tokens").alias("n_tokens"))
        )
        parts.select(
            "part", exclusive_running_sum("n_tokens", [], ["part"]).alias("part_start")
        ).write.parquet(f"{path}/parts")
        return cls(spark, path)

    def documents(self) -> DataFrame:
        """Decompress all documents into ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""

        def decompress_shards(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, doc_ids, doc_tokens, grammar in zip(*batch.columns):
                    bounds = offsets(doc_tokens.values.to_numpy())
                    token_ids = Grammar.from_bytes(grammar.as_py()).expand(
                        0, bounds[-1]
                    )
                    buffers = [
                        None,
                        pa.py_buffer(bounds * ID_BYTES),
                        pa.py_buffer(token_ids),
                    ]
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids.values,
                            "start": start.as_py() + bounds[:-1],
                            "n_tokens": doc_tokens.values,
                            "ids": pa.Array.from_buffers(
                                pa.large_binary(), len(doc_ids), buffers
                            ).cast(pa.binary()),
                        }
                    )

        shards = self._shards().select("start", "doc_ids", "doc_tokens", "grammar")
        id_type = shards.schema["doc_ids"].dataType.elementType.simpleString()
        return shards.mapInArrow(
            decompress_shards,
            f"doc_id {id_type}, start long, n_tokens long, ids binary",
        )

    def between(self, start: int, stop: int) -> DataFrame:
        """Read the global token range ``[start, stop)`` as one row of ``start`` and ``ids`` per overlapping shard."""

        def decompress_overlaps(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in (row for batch in batches for row in batch.to_pylist()):
                local_start = max(start - shard["start"], 0)
                local_stop = min(stop - shard["start"], shard["n_tokens"])
                token_ids = Grammar.from_bytes(shard["grammar"]).expand(
                    local_start, local_stop
                )
                yield pa.record_batch(
                    {
                        "start": [shard["start"] + local_start],
                        "ids": [token_ids.tobytes()],
                    }
                )

        overlapping = self._shards().filter(
            f"greatest(start, {start}L) < least(start + n_tokens, {stop}L)"
        )
        # Filter on an explicit part range so that predicate pushdown can skip all other files.
        min_part, max_part = overlapping.agg(F.min("part"), F.max("part")).first()
        pruned = overlapping.filter(F.col("part").between(min_part, max_part)).select(
            "start", "n_tokens", "grammar"
        )
        return pruned.mapInArrow(decompress_overlaps, "start long, ids binary")

    def _shards(self) -> DataFrame:
        # Safe to broadcast: one row per task that wrote the store.
        parts = F.broadcast(self.spark.read.parquet(f"{self.path}/parts"))
        shards = self.spark.read.parquet(f"{self.path}/shards").join(parts, "part")
        return shards.withColumn("start", F.col("part_start") + F.col("offset"))


def _encode_shards(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, shard_bytes: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield each shard's document ids, token ids, and document boundaries as offsets into those tokens."""
    for batch in in_steps(batches, SHARDS_PER_ENCODING * shard_bytes):
        token_ids, bounds = encoder.encode(batch["text"])
        for shard in steps(batch["text"], shard_bytes):
            doc_bounds = bounds[shard.start : shard.stop + 1]
            yield batch["id"][shard], token_ids[
                doc_bounds[0] : doc_bounds[-1]
            ], doc_bounds - doc_bounds[0]
