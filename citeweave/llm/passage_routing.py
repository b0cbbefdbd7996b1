"""Partition a corpus into groups of passages so that identical word windows always share a group.

Each window's anchor is its word n-gram with the minimum hash (winnowing; Schleimer et al., SIGMOD 2003).
Identical windows have the same anchor, so a window with a unique anchor cannot be a duplicate and is pruned.
The rest are grouped by the position of their anchor's first occurrence, which keeps the windows of a copied
span in one passage. Hashes are used only for routing; duplicates are confirmed by comparing the actual words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.llm.batches import iter_utf8_bytes, in_steps, concat_ranges, split_words
from citeweave.operators.joins import lookup
from citeweave.runtime import materialize, materialize_with_cleanup

# A group covers the anchors at 2 ** GROUP_BITS consecutive positions, each with at most MAX_ANCHOR_USES references.
GROUP_BITS = 9
MAX_ANCHOR_USES = 256
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
PASSAGE_KEY_COLUMNS = ["id", "digest", "offset"]


def find_candidate_passages(texts: DataFrame, window_words: int) -> DataFrame:
    """Return materialized passages of ``texts`` (``id, digest, text``) covering all potential duplicate windows.

    Each passage has ``id``, ``digest``, ``offset`` (word offset in the document), ``n_words``, ``text``, ``group``
    and ``in_reference``. A unique window appears in at most one passage. A group's reference passages
    are bounded in size and contain each of the group's duplicate windows at least twice.

    High-frequency anchors would skew their groups. For these, identical passages get a separate group, and one
    representative of each is rerouted using whole windows as anchors. In both cases only the first and last
    occurrences are needed as references, so a duplicate can be missed only on a 64-bit hash collision.
    """
    full_texts = texts.withColumn("offset", F.lit(0))
    anchor_words = max(window_words // 3, 1)
    passages = materialize_with_cleanup(
        _route_passages,
        full_texts,
        window_words,
        anchor_words,
        F.col("uses") <= MAX_ANCHOR_USES,
    )

    is_first_or_last = F.expr("place IN (first_place, last_place)")
    skewed = passages.filter("NOT in_reference").withColumns(
        {"anchor": F.xxhash64("text"), "first": F.lit(0)}
    )
    skewed = materialize(_with_anchor_stats(skewed, min_uses=1))
    duplicates = skewed.filter("uses > 1").withColumns(
        {"group": F.col("anchor"), "in_reference": is_first_or_last}
    )
    distinct = skewed.filter("place = first_place").select(*PASSAGE_KEY_COLUMNS, "text")
    rerouted = materialize_with_cleanup(
        _route_passages, distinct, window_words, window_words, is_first_or_last
    )
    return (
        passages.filter("in_reference")
        .union(duplicates.select(passages.columns))
        .union(rerouted)
    )


def _with_anchor_stats(runs: DataFrame, min_uses: int) -> DataFrame:
    """Keep runs whose ``anchor`` occurs at least ``min_uses`` times.

    Adds the run's position (``place``) and the anchor's ``uses``, ``first_place`` and ``last_place``.
    """
    positioned_runs = runs.withColumn(
        "place", F.expr("shiftright(xxhash64(id, digest), 1) + offset + first")
    )
    anchor_stats = positioned_runs.groupBy("anchor").agg(
        F.count("*").alias("uses"),
        F.min("place").alias("first_place"),
        F.max("place").alias("last_place"),
    )
    return lookup(
        positioned_runs, anchor_stats.filter(F.col("uses") >= min_uses), "anchor"
    )


def _route_passages(
    texts: DataFrame, window_words: int, anchor_words: int, in_reference: Column
) -> DataFrame:
    key_schema = (
        f"id {texts.schema['id'].dataType.simpleString()}, digest long, offset int"
    )

    def find_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches):
            yield from _find_anchor_runs(batch, window_words, anchor_words)

    def extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_extract_passages(batch, window_words) for batch in in_steps(batches))

    runs = materialize(
        texts.mapInArrow(find_runs, f"{key_schema}, first int, count int, anchor long")
    )
    group = F.shiftright("first_place", GROUP_BITS)
    route = F.struct(
        "first", "count", group.alias("group"), in_reference.alias("in_reference")
    )
    routes = materialize(
        _with_anchor_stats(runs, min_uses=2)
        .groupBy(F.struct(*PASSAGE_KEY_COLUMNS).alias("row"))
        .agg(F.sort_array(F.collect_set(route)).alias("runs"))
    )
    texts_with_runs = lookup(
        texts.withColumn("row", F.struct(*PASSAGE_KEY_COLUMNS)), routes, "row"
    ).drop("row")
    return texts_with_runs.mapInArrow(
        extract_passages,
        f"{key_schema}, n_words int, text string, group long, in_reference boolean",
    )


def _find_anchor_runs(
    batch: pa.RecordBatch, window_words: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of ``count`` consecutive windows that share an anchor, starting at window ``first``."""
    vocabulary, word_ids, row_offsets = split_words(batch["text"])
    window_starts = concat_ranges(
        row_offsets[:-1], np.maximum(np.diff(row_offsets) - window_words + 1, 0)
    )
    if not len(window_starts):
        return
    distinct_words = vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64
    ).take(word_ids)
    ngram_hashes = np.zeros(len(word_hashes) - anchor_words + 1, np.uint64)
    for shift in range(anchor_words):
        ngram_hashes *= HASH_MULTIPLIER
        ngram_hashes += word_hashes[shift : shift + len(ngram_hashes)]

    # Pack the position into the low bits so the sliding minimum also gives the argmin, with leftmost tie-breaking.
    sliding_min = (ngram_hashes & ~LOW_32_BITS_MASK) | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    width = 1
    ngrams_per_window = window_words - anchor_words + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
        width += step
    anchor_positions = (sliding_min.take(window_starts) & LOW_32_BITS_MASK).astype(
        np.int64
    )
    run_starts = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
    row_indices = np.searchsorted(row_offsets, window_starts[run_starts], "right") - 1
    yield pa.record_batch(
        {
            **{name: batch[name].take(row_indices) for name in PASSAGE_KEY_COLUMNS},
            "first": (window_starts[run_starts] - row_offsets[row_indices]).astype(
                np.int32
            ),
            "count": np.diff(run_starts, append=len(window_starts)).astype(np.int32),
            "anchor": ngram_hashes[anchor_positions[run_starts]].view(np.int64),
        }
    )


def _extract_passages(batch: pa.RecordBatch, window_words: int) -> pa.RecordBatch:
    """Merge each text's adjacent ``runs`` with the same routing into passages and extract their words."""
    row_indices = np.repeat(
        np.arange(len(batch)), pc.list_value_length(batch["runs"]).to_numpy()
    )
    first, count, group, in_reference = map(
        np.asarray, batch["runs"].flatten().flatten()
    )
    extends_previous = first[1:] == (first + count)[:-1]
    for key in (row_indices, group, in_reference):
        extends_previous &= key[1:] == key[:-1]
    passage_starts = np.flatnonzero(np.append(True, ~extends_previous))
    row_indices = row_indices[passage_starts]
    first = first[passage_starts]
    n_words = np.add.reduceat(count, passage_starts, dtype=np.int32) + (
        window_words - 1
    )

    spans_by_row = groupby(
        zip(row_indices.tolist(), first.tolist(), (first + n_words).tolist()),
        itemgetter(0),
    )
    passages = []
    for text, (_, spans) in zip(iter_utf8_bytes(batch["text"]), spans_by_row):
        words = text.split()
        passages += [b" ".join(words[start:end]) for _, start, end in spans]
    return pa.record_batch(
        {
            "id": batch["id"].take(row_indices),
            "digest": batch["digest"].take(row_indices),
            "offset": batch["offset"].to_numpy()[row_indices] + first,
            "n_words": n_words,
            "text": pa.array(passages, pa.binary()).view(pa.string()),
            "group": group[passage_starts],
            "in_reference": in_reference[passage_starts],
        }
    )
