"""Re-Pair compression (Larsson and Moffat, Proc. IEEE 2000) of one shard of token ids within a task.

Frequent pairs of adjacent symbols are iteratively replaced with new symbols. Each pass replaces many pairs
at once. When two overlap, the more frequent one takes priority, as it would in sequential Re-Pair.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from citeweave.llm.batches import offsets

# A rule stores two symbols and a length, so it only saves space when used at least four times.
MIN_RULE_USES = 4
# Stop once a pass shortens the sequence by less than this fraction.
MIN_PASS_GAIN = 0.02
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed sequence of token ids.

    Symbol ``s`` is either the token id ``terminals[s]`` or the pair ``rules[s - len(terminals)]``, and
    expands to ``lengths[s]`` ids. Expanding ``sequence`` reproduces the original input.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, token_ids: np.ndarray) -> Grammar:
        """Build a grammar from a non-empty array of token ids."""
        is_present = np.bincount(token_ids) > 0
        terminals = np.flatnonzero(is_present)
        sequence = (np.cumsum(is_present) - 1).astype(np.uint32).take(token_ids)
        rules = np.empty((0, 2), np.int64)
        lengths = np.ones(len(terminals), np.int64)
        while len(sequence) > MIN_RULE_USES:
            previous_length = len(sequence)
            sequence, new_rules = _replace_pairs(sequence, len(lengths))
            rules = np.vstack([rules, new_rules])
            lengths = np.append(lengths, lengths[new_rules].sum(axis=1))
            if previous_length - len(sequence) < MIN_PASS_GAIN * previous_length:
                break
        return cls(terminals, rules, lengths, sequence)

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decompress the token ids in ``[start, stop)``, using ``lengths`` to locate symbols and output offsets."""
        bounds = offsets(self.lengths.take(self.sequence))
        first = np.searchsorted(bounds, start, "right") - 1
        end = np.searchsorted(bounds, stop)
        symbols = self.sequence[first:end]
        positions = bounds[first:end] - bounds[first]
        expanded = np.empty(bounds[end] - bounds[first], np.uint32)
        while len(symbols):
            expanded[positions] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= len(self.terminals))
            left, right = self.rules.take(
                symbols.take(nonterminal_indices).astype(np.intp) - len(self.terminals),
                axis=0,
            ).T
            positions = positions.take(nonterminal_indices)
            symbols = np.concatenate([left, right])
            positions = np.concatenate([positions, positions + self.lengths.take(left)])
        return self.terminals.astype("<u4").take(
            expanded[start - bounds[first] : stop - bounds[first]]
        )

    def to_bytes(self) -> bytes:
        """Serialise as four 32-bit (entry count, bytes per entry) pairs, then the four arrays, all little-endian."""
        arrays = [self.terminals, self.rules.ravel(), self.lengths, self.sequence]
        downcast_arrays = [
            array.astype(f"<u{np.min_scalar_type(array.max(initial=0)).itemsize}")
            for array in arrays
        ]
        header = np.array(
            [(array.size, array.itemsize) for array in downcast_arrays], "<u4"
        )
        return b"".join(array.tobytes() for array in (header, *downcast_arrays))

    @classmethod
    def from_bytes(cls, data: bytes) -> Grammar:
        """Deserialise a grammar written by :meth:`to_bytes`."""
        header = np.frombuffer(data, "<u4", 8).reshape(4, 2)
        starts = header.nbytes + offsets(header.prod(axis=1, dtype=np.int64))
        terminals, rules, lengths, sequence = (
            np.frombuffer(data, f"<u{width}", count, start)
            for (count, width), start in zip(header, starts)
        )
        return cls(terminals, rules.reshape(-1, 2), lengths, sequence)


def _replace_pairs(
    sequence: np.ndarray, num_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement pass and return the shortened sequence and new rules, numbered from ``num_symbols``."""
    pairs = (
        sequence[:-1] * (np.uint32 if num_symbols < 1 << 16 else np.uint64)(num_symbols)
        + sequence[1:]
    )
    unique_pairs, counts = np.unique(pairs, return_counts=True)
    # Break ties randomly: if ranks increased along a repeated substring, only its last pair would be replaced.
    frequent_indices = np.random.default_rng(0).permutation(
        np.flatnonzero(counts >= MIN_RULE_USES)
    )
    frequent_pairs = unique_pairs[
        frequent_indices[np.argsort(counts[frequent_indices], kind="stable")]
    ]
    ranks = _lookup_pair_ranks(pairs, frequent_pairs)

    # Alternate the lowest bit so that every other pair is selected within a run of identical symbols.
    padded_priority = np.zeros(len(pairs) + 2, np.uint32)
    np.add(ranks, ranks, out=padded_priority[1:-1])
    padded_priority[1:-1:2] += 1
    priority = padded_priority[1:-1]
    local_maxima = np.flatnonzero(
        (priority > 1)
        & (priority > padded_priority[:-2])
        & (priority > padded_priority[2:])
    )
    ranks = ranks.take(local_maxima).astype(np.intp)
    has_rule = np.bincount(ranks, minlength=len(frequent_pairs) + 1) >= MIN_RULE_USES
    selected = np.flatnonzero(has_rule.take(ranks))
    positions = local_maxima.take(selected)

    sequence[positions] = (
        (np.cumsum(has_rule) + num_symbols - 1)
        .astype(np.uint32)
        .take(ranks.take(selected))
    )
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[1:][positions] = False
    return sequence.compress(keep_mask), np.column_stack(
        np.divmod(frequent_pairs[has_rule[1:]].astype(np.int64), num_symbols)
    )


def _lookup_pair_ranks(pairs: np.ndarray, frequent_pairs: np.ndarray) -> np.ndarray:
    """Return each pair's one-based index in ``frequent_pairs``, or 0 if it is not found.

    When two frequent pairs collide in the hash table, the less frequent one is deferred to the next pass.
    """
    key_type = pairs.dtype.type
    key_bits = 8 * pairs.itemsize
    slot_bits = len(frequent_pairs).bit_length() + 3

    def hash_to_slots(keys: np.ndarray) -> np.ndarray:
        return (
            (keys * key_type(HASH_MULTIPLIER >> (64 - key_bits)))
            >> key_type(key_bits - slot_bits)
        ).astype(np.intp)

    slot_ranks = np.zeros(1 << slot_bits, key_type)
    np.maximum.at(
        slot_ranks,
        hash_to_slots(frequent_pairs),
        np.arange(1, len(frequent_pairs) + 1, dtype=key_type),
    )
    hash_table = np.column_stack(
        [
            np.append(key_type(0), frequent_pairs).take(slot_ranks.astype(np.intp)),
            slot_ranks,
        ]
    )
    keys, ranks = hash_table.take(hash_to_slots(pairs), axis=0).T
    return (ranks * (keys == pairs)).astype(np.uint32, copy=False)
