"""NumPy and Arrow helpers for the texts of one batch, inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STEP_BYTES = 2 << 20


class TokenizedTexts(NamedTuple):
    """The words of some texts: text ``i`` consists of ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts at ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    pieces = lists.flatten().cast(pa.binary())
    filled = pc.binary_length(pieces).to_numpy() > 0
    encoded = pieces.filter(filled).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets(filled)[lists.offsets.to_numpy()],
    )


def steps(texts: pa.Array, step_bytes: int = STEP_BYTES) -> Iterator[slice]:
    """Cut non-null texts into runs of about ``step_bytes``, which bounds the working memory. Texts stay whole."""
    starts = offsets(pc.binary_length(texts).to_numpy())[:-1]
    cuts = np.flatnonzero(np.diff(starts // step_bytes, prepend=-1)).tolist()
    return (slice(first, end) for first, end in pairwise([*cuts, len(texts)]))


def in_steps(
    batches: Iterable[pa.RecordBatch], step_bytes: int = STEP_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into :func:`steps` by their ``text`` column."""
    return (
        batch[step] for batch in batches for step in steps(batch["text"], step_bytes)
    )


def iter_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Each non-null text as its UTF-8 bytes, one at a time."""
    return (text.as_py() for text in texts.cast(pa.large_binary()))


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of these lengths starts when they are laid end to end, followed by their total."""
    result = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=result[1:])
    return result


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + length)`` for each pair."""
    placed = offsets(lengths)
    return np.repeat(starts - placed[:-1], lengths) + np.arange(placed[-1])


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The maximal half-open spans that the given ones cover, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged
