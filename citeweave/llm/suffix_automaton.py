"""The suffix automaton (Blumer et al., TCS 1985) of one shard of passages, over words, inside a task."""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class SuffixAutomaton:
    """Recognises every run of words of its passages. State 0 is the empty run.

    For each state, ``lengths`` has its longest run, ``links`` the state of the longest suffix that ends in
    more places, and ``repeated`` whether its runs occur more than once.
    """

    transitions: list[dict[bytes, int]]
    links: list[int]
    lengths: list[int]
    repeated: bytearray

    @classmethod
    def of(cls, passages: Iterable[Sequence[bytes]]) -> SuffixAutomaton:
        """Build the automaton in time and space linear in the words. No run spans two passages."""
        automaton = cls([{}], [-1], [0], bytearray())
        ends = []
        for passage in passages:
            state = 0
            for word in passage:
                state = automaton._extend(state, word)
                ends.append(state)

        # A state ends in several places if several prefixes lead to it, or if another state links to it.
        repeated = automaton.repeated
        reached = bytearray(len(automaton.links))
        repeated.extend(reached)
        for state in ends:
            repeated[state], reached[state] = reached[state], True
        for state in automaton.links[1:]:
            repeated[state] = True
        return automaton

    def matching_statistics(self, words: Iterable[bytes]) -> Iterator[int]:
        """For each word, the length of the longest run ending there that the passages hold more than once."""
        transitions = self.transitions
        links = self.links
        lengths = self.lengths
        repeated = self.repeated
        state = length = 0
        for word in words:
            while not (
                (following := transitions[state].get(word)) and repeated[following]
            ):
                if not state:
                    break
                state = links[state]
                length = lengths[state]
            else:
                state, length = following, length + 1
            yield length

    def to_bytes(self) -> bytes:
        """A compact form to send to other tasks."""
        return zlib.compress(
            pickle.dumps((self.transitions, self.links, self.lengths, self.repeated)), 1
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> SuffixAutomaton:
        """Read what :meth:`to_bytes` wrote."""
        return cls(*pickle.loads(zlib.decompress(data)))

    def _extend(self, last: int, word: bytes) -> int:
        """The state of the longest run of ``last`` followed by ``word``, which is added if it is new."""
        transitions, links = self.transitions, self.links
        if word in transitions[last]:
            return self._solid_target(last, word)
        new = len(links)
        transitions.append({})
        links.append(0)
        self.lengths.append(self.lengths[last] + 1)
        while last >= 0 and word not in transitions[last]:
            transitions[last][word] = new
            last = links[last]
        if last >= 0:
            links[new] = self._solid_target(last, word)
        return new

    def _solid_target(self, state: int, word: bytes) -> int:
        """Follow a transition, first splitting its target if that also stands for longer runs."""
        transitions = self.transitions
        links = self.links
        lengths = self.lengths
        target = transitions[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        clone = len(links)
        transitions.append(transitions[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        links[target] = clone
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = links[state]
        return clone
