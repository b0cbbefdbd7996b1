"""Candidate generation and verification for one tile of a set similarity join.

Each row of a tile contains a set (``terms``, sorted ascending), its join ``key``, the number of
terms encoded in that key (``depth``) and the ``position`` of the last of those terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa

from citeweave.kernels.lists import RaggedArray, concat_ranges

MAX_SIGNATURES = 2_000_000
# Key matches are processed in batches, each small enough to verify all of its pairs at once.
TERMS_PER_STEP = 1_000_000
# Generating and sorting one signature costs about as much as filtering out this many key matches.
GUESS_COST = 8
# A dense tile with more terms across both sides is repartitioned on longer keys into parts of about this size.
TERMS_PER_PART = 300_000

_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
_END_SENTINEL = -1


@dataclass(frozen=True)
class _PrefixSignatures:
    """Prefix-filter signatures: every possible choice of the first ``depth`` terms that a set shares with a match.

    ``depth`` and ``slack`` are per set; ``slack`` is how many of its terms a similar set may lack. Per signature,
    ``row`` indexes the set, ``position`` locates the last chosen term, and ``key`` hashes all chosen terms. A set
    that may share fewer than ``depth`` terms is treated as padded with sentinel terms common to all sets.
    """

    sets: RaggedArray
    slack: np.ndarray
    depth: np.ndarray
    row: np.ndarray
    position: np.ndarray
    key: np.ndarray

    @classmethod
    def of(cls, tile: pa.Table, share: Fraction) -> _PrefixSignatures:
        """Build signatures from the tile's keys, for matches that must contain more than ``share`` of a set's terms."""
        sets = RaggedArray.of(tile["terms"])
        position = tile["position"].to_numpy()
        depth = tile["depth"].to_numpy()
        slack = sets.sizes - sets.sizes * share.numerator // share.denominator - 1
        row = np.flatnonzero(position < slack + depth)
        return cls(sets, slack, depth, row, position[row], tile["key"].to_numpy()[row])

    def choices(self) -> np.ndarray:
        """Return the number of possible positions for each signature's next shared term."""
        return (self.slack + self.depth)[self.row] - self.position

    def extended(self) -> _PrefixSignatures:
        """Return all extensions of the signatures by one term."""
        num_choices = self.choices()
        row = np.repeat(self.row, num_choices)
        position = concat_ranges(self.position + 1, num_choices)
        term = self.sets.values.take(self.sets.starts[row] + position, mode="clip")
        term = np.where(position < self.sets.sizes[row], term, _END_SENTINEL)
        key = np.repeat(self.key, num_choices) * _HASH_MULTIPLIER + term
        return replace(self, depth=self.depth + 1, row=row, position=position, key=key)

    def parts(self, count: int) -> Iterator[tuple[np.ndarray, _PrefixSignatures]]:
        """Hash-partition by key, yielding ``(original row indices, partition)`` with one set per signature."""
        partition_ids = self.key % count
        order = np.argsort(partition_ids)
        for indices in np.split(
            order, np.searchsorted(partition_ids[order], np.arange(1, count))
        ):
            rows = self.row[indices]
            set_fields = self.sets.take(rows), self.slack[rows], self.depth[rows]
            yield rows, _PrefixSignatures(
                *set_fields,
                np.arange(len(rows)),
                self.position[indices],
                self.key[indices],
            )

    def remainders(self, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit XOR bitmap of each signature's suffix terms, and its Hamming distance budget.

        If two signatures encode the first shared terms of a similar pair, the Hamming distance between their
        bitmaps is less than the sum of their budgets (Sandes et al., Information Systems 2020).
        """
        parity = np.bitwise_xor.accumulate(
            np.uint64(1) << (self.sets.values % 64).astype(np.uint64)
        )
        start = self.sets.starts[self.row]
        size = self.sets.sizes[self.row]
        bitmaps = (
            parity[start + size - 1]
            ^ parity[start + np.minimum(self.position, size - 1)]
        )
        max_overlap = self.depth[self.row] + size - self.position - 1
        return bitmaps, max_overlap - size * float(2 * threshold / (1 + threshold))


class _KeyMatches:
    """An equi-join index that maps each right key to its matching range of the sorted left keys."""

    def __init__(self, left: np.ndarray, right: np.ndarray) -> None:
        self.order = np.argsort(left)
        right_order = np.argsort(right)
        left, right = left[self.order], right[right_order]
        self.starts, ends = np.empty((2, len(right)), np.int64)
        self.starts[right_order] = np.searchsorted(left, right, "left")
        ends[right_order] = np.searchsorted(left, right, "right")
        self.sizes = ends - self.starts
        self.count = self.sizes.sum()


def find_similar_sets(
    left: pa.Table, right: pa.Table, threshold: Fraction, ordered: bool
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the pairs whose Jaccard similarity exceeds ``threshold`` and whose key encodes their first shared terms.

    Each batch contains left row indices, right row indices, intersection sizes and union sizes. If
    ``ordered`` is set, only pairs whose left set sorts first by size and ``group`` are yielded.
    """
    signatures_a = _PrefixSignatures.of(
        left, 2 * threshold / (1 + threshold) if ordered else threshold
    )
    signatures_b = _PrefixSignatures.of(right, threshold)
    group_a = left["group"].to_numpy()
    group_b = right["group"].to_numpy()

    if not _is_crowded(signatures_a, signatures_b):
        yield from _verify_candidates(
            signatures_a, signatures_b, group_a, group_b, threshold, ordered
        )
        return
    extended = signatures_a.extended(), signatures_b.extended()
    num_partitions = (
        sum(side.sets.sizes[side.row].sum() for side in extended) // TERMS_PER_PART + 1
    )
    for (rows_a, part_a), (rows_b, part_b) in zip(
        *(side.parts(num_partitions) for side in extended)
    ):
        for a, b, overlap, union_size in _verify_candidates(
            part_a, part_b, group_a[rows_a], group_b[rows_b], threshold, ordered
        ):
            yield rows_a[a], rows_b[b], overlap, union_size


def _is_crowded(a: _PrefixSignatures, b: _PrefixSignatures) -> bool:
    """Return whether a tile is large and its key matches would cost more than replicating sets for longer keys."""
    if len(a.sets.values) + len(b.sets.values) <= TERMS_PER_PART:
        return False
    copied_terms = sum(side.choices() @ side.sets.sizes[side.row] for side in (a, b))
    return copied_terms * GUESS_COST < _KeyMatches(a.key, b.key).count


def _verify_candidates(
    signatures_a: _PrefixSignatures,
    signatures_b: _PrefixSignatures,
    group_a: np.ndarray,
    group_b: np.ndarray,
    threshold: Fraction,
    ordered: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield verified pairs as in :func:`find_similar_sets`. Each set must have at most one signature."""
    position_a = np.zeros(len(group_a), np.int64)
    position_b = np.zeros(len(group_b), np.int64)
    position_a[signatures_a.row], position_b[signatures_b.row] = (
        signatures_a.position,
        signatures_b.position,
    )

    for a, b in _generate_candidates(signatures_a, signatures_b, threshold):
        size_a = signatures_a.sets.sizes[a]
        size_b = signatures_b.sets.sizes[b]
        is_eligible = (
            np.minimum(size_a, size_b) * threshold.denominator
            > np.maximum(size_a, size_b) * threshold.numerator
        )
        if ordered:
            is_eligible &= np.where(
                size_a == size_b, group_a[a] < group_b[b], size_a < size_b
            )
        a, b = a[is_eligible], b[is_eligible]

        sets_a = signatures_a.sets.take(a)
        sets_b = signatures_b.sets.take(b)
        indices_a, indices_b = sets_a.common(sets_b)
        pair, first, overlap = np.unique(
            sets_a.rows[indices_a], return_index=True, return_counts=True
        )
        a = a[pair]
        b = b[pair]
        union_size = sets_a.sizes[pair] + sets_b.sizes[pair] - overlap
        depth = signatures_a.depth[a]
        last = first + np.minimum(depth, overlap) - 1
        pad_offset = depth - overlap - 1
        last_a = np.where(
            pad_offset < 0,
            indices_a[last] - sets_a.starts[pair],
            sets_a.sizes[pair] + pad_offset,
        )
        last_b = np.where(
            pad_offset < 0,
            indices_b[last] - sets_b.starts[pair],
            sets_b.sizes[pair] + pad_offset,
        )
        is_match = (
            (overlap * threshold.denominator > union_size * threshold.numerator)
            & (last_a == position_a[a])
            & (last_b == position_b[b])
        )
        yield a[is_match], b[is_match], overlap[is_match], union_size[is_match]


def _generate_candidates(
    a: _PrefixSignatures, b: _PrefixSignatures, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct row pairs that share a signature and pass the bitmap filter."""
    a, b, matches = _extend_prefixes_adaptively(a, b)
    bitmaps_a, budget_a = (column[matches.order] for column in a.remainders(threshold))
    bitmaps_b, budget_b = b.remainders(threshold)

    # All signatures of a right row fall into the same batch, so deduplicating within each batch is sufficient.
    terms_per_row = np.bincount(b.row, matches.sizes * b.sets.sizes[b.row])
    batch_ids = (np.cumsum(terms_per_row) // TERMS_PER_STEP)[b.row]
    for signature_indices in np.split(
        np.arange(len(batch_ids)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        sizes = matches.sizes[signature_indices]
        i = concat_ranges(matches.starts[signature_indices], sizes)
        j = np.repeat(signature_indices, sizes)
        candidates = np.flatnonzero(
            np.bitwise_count(bitmaps_a[i] ^ bitmaps_b[j]) < budget_a[i] + budget_b[j]
        )
        pair_keys = np.sort(
            a.row[matches.order[i[candidates]]] * len(b.slack) + b.row[j[candidates]]
        )
        yield np.divmod(pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(b.slack))


def _extend_prefixes_adaptively(
    a: _PrefixSignatures, b: _PrefixSignatures
) -> tuple[_PrefixSignatures, _PrefixSignatures, _KeyMatches]:
    """Extend prefixes, trading more signatures for fewer false positives (Wang et al., SIGMOD 2012)."""
    matches = _KeyMatches(a.key, b.key)
    while a.choices().sum() + b.choices().sum() < min(
        matches.count / GUESS_COST, MAX_SIGNATURES
    ):
        extended_a = a.extended()
        extended_b = b.extended()
        extended_matches = _KeyMatches(extended_a.key, extended_b.key)
        if extended_matches.count >= matches.count:
            break
        a = extended_a
        b = extended_b
        matches = extended_matches
    return a, b, matches


def overlap_counts(sample: pa.Table) -> pa.Table:
    """Count the overlapping ``pairs`` of a small sample's ``terms`` sets, grouped by intersection and union size."""
    sets = RaggedArray.of(sample["terms"])
    order = np.argsort(sets.values, kind="stable")
    overlap = np.zeros((len(sample), len(sample)), np.int32)
    for posting_list in np.split(
        sets.rows[order], np.flatnonzero(np.diff(sets.values[order])) + 1
    ):
        overlap[posting_list[:, None], posting_list] += 1
    a, b = np.nonzero(np.triu(overlap > 0, 1))
    sizes = pa.table(
        {
            "shared": overlap[a, b],
            "combined": sets.sizes[a] + sets.sizes[b] - overlap[a, b],
        }
    )
    counts = sizes.group_by(["shared", "combined"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    return counts.rename_columns({"count_all": "pairs"})
