"""Benchmark contamination detection with an Aho-Corasick automaton (Aho and Corasick, CACM 1975).

Spark splits the normalised benchmark items into word n-grams. An automaton built from those n-grams is
broadcast and each document is scanned map-side in a single pass, so the corpus is never shuffled.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from typing import Any

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from citeweave.functions.columns import total
from citeweave.llm.batches import iter_utf8_bytes, merge_spans
from citeweave.llm.columns import PassthroughColumns, ascii_lower, let, named, text_of
from citeweave.runtime import drop_scratch_tables, materialize, materialize_measured

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(SEPARATORS),
)

SPAN_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("first_word", "end_word", "start", "end")]
)
CONTAMINATION_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("item_ids", pa.list_(pa.string())),
        ("spans", pa.list_(SPAN_TYPE)),
    ]
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_columns: tuple[str, ...] = ("text",),
    window_words: int = 10,
    max_automaton_bytes: int = 4 << 20,
) -> DataFrame:
    """Flag the spans of each document that match ``window_words`` consecutive words of a benchmark item.

    Matching is ASCII case-insensitive and treats non-alphanumeric ASCII characters as separators. N-grams are
    extracted separately from each of ``item_text_columns``, such as question and answer. An item text shorter
    than the window forms a single n-gram, and one without words matches nothing. Adds these columns:

    * ``n_words``, ``n_hit`` (words inside any match) and ``contaminated`` (``n_hit > 0``);
    * ``item_ids``: the distinct ids of the matching items, as sorted strings. An item with a null id
      still matches but is not listed;
    * ``spans``: the maximal runs of matched words, as zero-based, half-open ranges of words (``first_word``,
      ``end_word``) and of code points in the original text (``start``, ``end``).

    A null or empty text has no words, and an empty benchmark produces no matches. The automaton needs about
    50 bytes of memory per byte of n-gram text. If the n-grams exceed ``max_automaton_bytes``, they are
    hash-partitioned across several automata and the corpus is scanned once per automaton, with the same result.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    ngrams, metrics = materialize_measured(
        _extract_benchmark_ngrams(
            benchmark, item_id_column, item_text_columns, window_words
        ),
        size=total(F.octet_length(F.concat_ws(" ", "window", "item_id"))),
    )
    num_shards = max(1, -(-metrics["size"] // max_automaton_bytes))
    passthrough = PassthroughColumns(
        documents,
        text=text_of(text_column),
        found=F.lit(None).cast(from_arrow_type(CONTAMINATION_RESULT_TYPE)),
    )
    scanned = checkpoint = passthrough.rows
    for shard in range(num_shards):
        if shard:
            scanned = materialize(scanned)
            drop_scratch_tables(checkpoint)
            checkpoint = scanned
        automaton = _build_automaton(
            ngrams.where(
                F.pmod(F.xxhash64("window", "item_id"), F.lit(num_shards)) == shard
            )
        )
        broadcast_automaton = documents.sparkSession.sparkContext.broadcast(automaton)
        scanned = scanned.withColumn(
            "found", _scan(broadcast_automaton, F.col("text"), F.col("found"))
        )
    drop_scratch_tables(ngrams)
    flattened = scanned.select(*passthrough.aliases, "found.*").withColumn(
        "contaminated", F.col("n_hit") > 0
    )
    return passthrough.restore(
        flattened, *CONTAMINATION_RESULT_TYPE.names, "contaminated"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    text_column: str = "text",
    **options: Any,
) -> DataFrame:
    """Return the uncontaminated rows unchanged. ``options`` are forwarded to :func:`find_contamination`."""
    passthrough = PassthroughColumns(documents, text=named(text_column))
    return passthrough.restore(
        find_contamination(passthrough.rows, benchmark, **options).where(
            "NOT contaminated"
        )
    )


def _extract_benchmark_ngrams(
    benchmark: DataFrame, id_column: str, text_columns: tuple[str, ...], length: int
) -> DataFrame:
    def build_ngrams(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - length + 1, F.lit(1)))
        return F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, length), " ")
        )

    items = benchmark.select(
        named(id_column).cast("string"), F.explode(F.array(*map(text_of, text_columns)))
    )
    words = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(WORD_PATTERN), 0)
    ngrams = items.toDF("item_id", "text").select(
        "item_id", F.explode(let(words, build_ngrams)).alias("window")
    )
    return ngrams.where("window <> ''").distinct()


def _build_automaton(ngrams: DataFrame) -> ahocorasick.Automaton | None:
    """Build an automaton that maps each n-gram to its word count and item ids, or return None for empty input.

    Keys are padded with spaces to match whole words, and decoded as Latin-1 to get one character per byte.
    """
    item_ids_by_ngram = defaultdict(set)
    for item_id, ngram in ngrams.select(
        "item_id", F.col("window").cast("binary")
    ).collect():
        item_ids_by_ngram[ngram.decode("latin-1")].add(item_id)
    if not item_ids_by_ngram:
        return None
    automaton = ahocorasick.Automaton()
    for ngram, item_ids in item_ids_by_ngram.items():
        automaton.add_word(
            f" {ngram} ", (ngram.count(" ") + 1, tuple(item_ids - {None}))
        )
    automaton.make_automaton()
    return automaton


def _scan(
    broadcast_automaton: Broadcast, text: Column, previous_result: Column
) -> Column:
    @F.arrow_udf(from_arrow_type(CONTAMINATION_RESULT_TYPE))
    def scan_texts(texts: pa.Array, previous_results: pa.Array) -> pa.Array:
        results = [
            _scan_for_contamination(broadcast_automaton.value, *row)
            for row in zip(iter_utf8_bytes(texts), previous_results.to_pylist())
        ]
        return pa.array(results, CONTAMINATION_RESULT_TYPE)

    return scan_texts(text, previous_result)


def _scan_for_contamination(
    automaton: ahocorasick.Automaton | None, text: bytes, previous_result: dict | None
) -> tuple:
    words = text.translate(NORMALIZATION_TABLE).split()
    normalized = b" %s " % b" ".join(words)
    matches = list(automaton.iter(normalized.decode("latin-1"))) if automaton else []
    matched_ranges = (
        [(span["first_word"], span["end_word"]) for span in previous_result["spans"]]
        if previous_result
        else []
    )
    if not matches and not matched_ranges:
        return len(words), 0, [], []

    # Every match ends on a space, whose index in space_offsets equals the number of words before it.
    space_offsets = np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" "))
    ends = np.searchsorted(space_offsets, [offset for offset, _ in matches]).tolist()
    item_ids = set(previous_result["item_ids"] if previous_result else ())
    for end, (_, (length, matched_item_ids)) in zip(ends, matches):
        matched_ranges.append((end - length, end))
        item_ids.update(matched_item_ids)
    word_offsets = [
        word.span() for word in re.finditer(WORD_PATTERN, text.decode(errors="replace"))
    ]
    spans = [
        (first, end, word_offsets[first][0], word_offsets[end - 1][1])
        for first, end in merge_spans(matched_ranges)
    ]
    return (
        len(words),
        sum(end - first for first, end, _, _ in spans),
        sorted(item_ids),
        spans,
    )
