"""Exact substring deduplication (Lee et al., ACL 2022) using matching statistics against suffix automata.

The corpus is matched against itself. Matching every document against every shard would be quadratic, so
``passage_routing`` first extracts the passages that may contain a duplicate and groups them so that identical
windows share a group. Groups are packed into reference shards of bounded size, each with one suffix
automaton, and a passage is matched only against its own shard's automaton. The automata of the most heavily
loaded shards are broadcast, up to a size limit. Passages of the remaining shards are shuffled by shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from citeweave.functions.columns import total
from citeweave.llm.batches import iter_utf8_bytes, merge_spans
from citeweave.llm.columns import WHITESPACE, PassthroughColumns, named, text_of
from citeweave.llm.passage_routing import find_candidate_passages
from citeweave.llm.suffix_automaton import SuffixAutomaton
from citeweave.operators.joins import lookup
from citeweave.runtime import materialize, materialize_with_cleanup, compute_aggregates

MAX_BROADCAST_SHARDS = 64
# Each task matches about this multiple of a shard's word count; hotter shards are split across tasks (lanes).
STREAMED_SHARDS_PER_LANE = 8
WORD_BYTE_MASK = bytes(chr(byte) not in WHITESPACE for byte in range(256))

SPAN_TYPE = pa.struct([("first_word", pa.int32()), ("end_word", pa.int32())])
REMOVAL_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("removed_spans", pa.list_(SPAN_TYPE)),
        ("kept_text", pa.binary()),
    ]
)


def remove_repeated_passages(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int = 35,
    shard_words: int = 200_000,
    max_broadcast_words: int = 1_000_000,
) -> DataFrame:
    """Remove every word in a sequence of ``min_words`` words that also occurs at another position in the corpus.

    Words are compared exactly. Duplicates are detected on the original input and all occurrences are removed,
    including overlapping ones within a document. Adds ``n_words``, ``n_removed``, ``removed_spans`` (maximal
    half-open word ranges, 0-based) and ``kept_text``: the text without those words and their trailing whitespace.

    Each row is a separate document regardless of id, so duplicate rows match each other. Null text is treated as
    empty, and text shorter than ``min_words`` is unchanged. A reference shard holds about ``shard_words`` words,
    and broadcast shards total at most ``max_broadcast_words``; neither setting affects the result.
    """
    if min_words < 1 or shard_words < 1:
        raise ValueError("Runs and shards need at least one word.")
    text = text_of(text_column)
    passthrough = PassthroughColumns(
        documents, id=named(id_column), digest=F.xxhash64(text), text=text
    )
    texts = passthrough.rows.select("id", "digest", "text")
    spans = materialize_with_cleanup(
        _find_duplicate_spans, texts, min_words, shard_words, max_broadcast_words
    )
    deduplicated = (
        lookup(
            passthrough.rows.withColumn("row", F.struct("id", "digest")),
            spans,
            "row",
            "left",
        )
        .withColumn("removal", _span_removal_column(F.col("text"), F.col("spans")))
        .select(*passthrough.aliases, "text", "removal.*")
        .withColumn("kept_text", F.coalesce(F.col("kept_text").cast("string"), "text"))
    )
    return passthrough.restore(deduplicated, *REMOVAL_RESULT_TYPE.names)


def _find_duplicate_spans(
    texts: DataFrame, min_words: int, shard_words: int, max_broadcast_words: int
) -> DataFrame:
    """Return the word ``spans`` to remove from each ``row`` that contains duplicated text."""
    passages = find_candidate_passages(texts, min_words)
    reference_words = total(F.when(F.col("in_reference"), F.col("n_words")))
    shard_count = (
        compute_aggregates(passages, words=reference_words)["words"] // shard_words + 1
    )
    passages = passages.withColumn(
        "shard", F.pmod(F.xxhash64("group"), F.lit(shard_count))
    )
    shard_stats = materialize(
        passages.groupBy("shard").agg(
            reference_words.alias("held"), F.sum("n_words").alias("streamed")
        )
    )

    hot_shards = shard_stats.orderBy(F.desc("streamed"), "shard").take(
        MAX_BROADCAST_SHARDS
    )
    cumulative_words = accumulate(row.held for row in hot_shards)
    broadcast_shards = [
        row.shard
        for row, n_words in zip(hot_shards, cumulative_words)
        if n_words <= max_broadcast_words
    ]
    is_broadcast = F.col("shard").isin(broadcast_shards)
    lane_counts = shard_stats.select(
        "shard",
        F.ceil(F.col("streamed") / (STREAMED_SHARDS_PER_LANE * shard_words)).alias(
            "lanes"
        ),
    )
    schema = f"id {texts.schema['id'].dataType.simpleString()}, digest long, first_word int, end_word int"
    spans = _match_broadcast(passages.where(is_broadcast), min_words, schema).union(
        _match_grouped(
            lookup(passages.where(~is_broadcast), lane_counts, "shard"),
            min_words,
            schema,
        )
    )
    return spans.groupBy(F.struct("id", "digest").alias("row")).agg(
        F.collect_set(F.array("first_word", "end_word")).alias("spans")
    )


def _match_broadcast(passages: DataFrame, min_words: int, schema: str) -> DataFrame:
    """Build the shards' automata on executors and broadcast them to match passages without a shuffle."""

    def build_serialized_automaton(shard: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "automaton": [_build_automaton(shard).to_bytes()],
            }
        )

    serialized = (
        passages.where("in_reference")
        .groupBy("shard")
        .applyInArrow(build_serialized_automaton, "shard long, automaton binary")
    )
    automata = passages.sparkSession.sparkContext.broadcast(dict(serialized.collect()))

    def match_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_automaton = lru_cache(1)(
            lambda shard: SuffixAutomaton.from_bytes(automata.value[shard])
        )
        for batch in batches:
            yield from _find_match_spans(
                batch, map(load_automaton, batch["shard"].to_pylist()), min_words
            ).to_batches()

    return passages.sortWithinPartitions("shard").mapInArrow(match_partition, schema)


def _match_grouped(passages: DataFrame, min_words: int, schema: str) -> DataFrame:
    """Replicate each shard's reference passages across its ``lanes`` (salt values) and match each passage in one lane."""

    def match_lane(lane: pa.Table) -> pa.Table:
        automaton = _build_automaton(lane.filter(lane["in_reference"]))
        return _find_match_spans(
            lane.filter(lane["streamed"]), repeat(automaton), min_words
        )

    salted = (
        passages.selectExpr(
            "*", "pmod(xxhash64(id, digest, offset), lanes) AS own_lane"
        )
        .selectExpr(
            "*",
            "explode(IF(in_reference, sequence(0L, lanes - 1), array(own_lane))) AS lane",
        )
        .selectExpr(
            "shard",
            "lane",
            "id",
            "digest",
            "offset",
            "text",
            "in_reference",
            "lane = own_lane AS streamed",
        )
    )
    return salted.groupBy("shard", "lane").applyInArrow(match_lane, schema)


def _build_automaton(reference: pa.Table) -> SuffixAutomaton:
    return SuffixAutomaton.of(
        text.split() for text in iter_utf8_bytes(reference["text"])
    )


def _find_match_spans(
    passages: pa.Table | pa.RecordBatch,
    automata: Iterable[SuffixAutomaton],
    min_words: int,
) -> pa.Table:
    """Return each passage's merged spans of matches of at least ``min_words`` words, as document word offsets."""
    matches = []
    offsets = passages["offset"].to_pylist()
    for row, (text, offset, automaton) in enumerate(
        zip(iter_utf8_bytes(passages["text"]), offsets, automata)
    ):
        match_lengths = enumerate(
            automaton.matching_statistics(text.split()), offset + 1
        )
        max_end_by_start = {
            end - length: end for end, length in match_lengths if length >= min_words
        }
        matches += [(row, *span) for span in merge_spans(max_end_by_start.items())]
    row_indices, starts, ends = np.array(matches, np.int32).reshape(-1, 3).T
    keys = {name: passages[name].take(row_indices) for name in ("id", "digest")}
    return pa.table({**keys, "first_word": starts, "end_word": ends})


def _span_removal_column(text: Column, spans: Column) -> Column:
    @F.arrow_udf(from_arrow_type(REMOVAL_RESULT_TYPE))
    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                _remove_word_spans(*row)
                for row in zip(iter_utf8_bytes(texts), span_lists.to_pylist())
            ],
            REMOVAL_RESULT_TYPE,
        )

    return remove_spans(text, spans)


def _remove_word_spans(text: bytes, spans: list[list[int]] | None) -> tuple:
    """Remove ``spans`` from ``text`` and return the fields of ``REMOVAL_RESULT_TYPE``.

    ``kept_text`` is None if the text is unchanged, to avoid sending it back to the JVM.
    """
    word_mask = b"\0" + text.translate(WORD_BYTE_MASK)
    if not spans:
        return word_mask.count(b"\0\1"), 0, [], None
    word_starts = np.append(
        np.flatnonzero(np.diff(np.frombuffer(word_mask, np.int8)) > 0), len(text)
    )
    removed_spans = merge_spans(map(tuple, spans))
    byte_bounds = [0, *word_starts[np.ravel(removed_spans)].tolist(), len(text)]
    kept_text = b"".join(
        text[start:end] for start, end in zip(byte_bounds[::2], byte_bounds[1::2])
    )
    return (
        len(word_starts) - 1,
        sum(end - start for start, end in removed_spans),
        removed_spans,
        kept_text,
    )
