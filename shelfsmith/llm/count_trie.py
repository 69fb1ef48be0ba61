"""A frequency-vector trie for finding words at edit distance one.

A word's vector counts its letters in each of ``GROUPS`` groups, and level n of the trie branches on the nth
count. One edit adds a letter, removes one, or does both. A neighbour's leaf is therefore reached by a path
that matches the word's own counts, except for at most one surplus (+1) and one deficit (-1).

A surplus for one word of a pair is a deficit for the other. The search therefore only follows paths that use
their surplus first, which finds every pair of leaves once.
"""

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfsmith.llm.arrays import (
    combine,
    from_binary,
    lengths_to_offsets,
    parent_indices,
    index_in_sorted,
    row_sums,
    run_starts,
    mix64,
    slice_by_size,
    concat_ranges,
)

# Letters are grouped by code point modulo this value, which avoids collisions within most alphabets.
GROUPS = 32
# How much of its edit budget a path has used.
NOTHING, SURPLUS, BOTH = range(3)
_PATHS_AT_ONCE, _ITEMS_AT_ONCE = 50_000, 500_000


class Paths(NamedTuple):
    """A batch of search paths: each path's query vector index, its node's row range, and its used edit budget."""

    vectors: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    spent: np.ndarray

    def take(self, selection: np.ndarray | slice) -> "Paths":
        return Paths(*(column[selection] for column in self))


class CountTrie:
    """A trie over sorted vectors, given with one row per level. A node is the range of vectors with its prefix."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._size, self._edges = vectors.shape[1], []
        nodes = np.zeros(self._size, np.int64)
        for counts in vectors:
            self._edges.append(nodes << 32 | counts)
            nodes = np.searchsorted(self._edges[-1], self._edges[-1])

    def search(self, vectors: np.ndarray, dead_ends: bool = False) -> Iterator[Paths]:
        """Yield the paths that reach a leaf within the edit budget, depth first, in bounded batches.

        With ``dead_ends``, also yield paths with no matching child. Their empty range is the insertion point.
        """
        zeros = np.zeros(vectors.shape[1], np.int64)
        stack = [
            (
                0,
                Paths(
                    np.arange(len(zeros)), zeros, zeros + self._size, zeros + NOTHING
                ),
            )
        ]
        while stack:
            level, paths = stack.pop()
            if level == len(self._edges):
                yield paths
                continue
            paths = self._descend(
                paths, vectors[level].take(paths.vectors), self._edges[level]
            )
            if dead_ends:
                yield paths.take(paths.starts == paths.stops)
            active = np.flatnonzero(paths.starts < paths.stops)
            for start in range(0, len(active), _PATHS_AT_ONCE):
                stack.append(
                    (level + 1, paths.take(active[start : start + _PATHS_AT_ONCE]))
                )

    @staticmethod
    def _descend(paths: Paths, counts: np.ndarray, edges: np.ndarray) -> Paths:
        deficit_allowed = (paths.spent == SURPLUS) & (counts > 0)
        moves = [
            np.arange(len(counts)),
            np.flatnonzero(paths.spent == NOTHING),
            np.flatnonzero(deficit_allowed),
        ]
        parents = np.concatenate(moves)
        deltas = np.repeat([0, 1, -1], list(map(len, moves)))
        edge_keys = (paths.starts << 32 | counts).take(parents) + deltas
        starts, stops = (
            np.searchsorted(edges, edge_keys, side) for side in ("left", "right")
        )
        return Paths(
            paths.vectors.take(parents),
            starts,
            stops,
            paths.spent.take(parents) + np.abs(deltas),
        )


class EncodedWords:
    """Words as code points, with their sorted distinct ``vectors``. ``leaves`` maps each word to its vector."""

    def __init__(self, words: pa.Array) -> None:
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        self.letters = np.frombuffer(
            from_binary(words)[0].tobytes().decode().encode("utf-32-le"), "<i4"
        )
        counts = np.zeros(
            (GROUPS, len(words)), np.min_scalar_type(self.lengths.max(initial=0))
        )
        np.add.at(counts, (self.letters % GROUPS, parent_indices(self.lengths)), 1)

        self._order = np.lexsort(counts[::-1])
        self._firsts = run_starts(*counts[:, self._order])
        self.sizes = np.diff(self._firsts, append=len(words))
        self.vectors = counts[:, self._order[self._firsts]]
        self.leaves = np.empty(len(words), np.int64)
        self.leaves[self._order] = parent_indices(self.sizes)

    def members(self, leaves: np.ndarray) -> np.ndarray:
        """Return the word indices of the given leaves, concatenated leaf by leaf."""
        return self._order.take(concat_ranges(self._firsts[leaves], self.sizes[leaves]))

    @cached_property
    def halves(self) -> np.ndarray:
        """Half-word hashes, indexed by side (prefix, suffix), rounding of the half length (down, up) and word."""
        lengths = self.lengths.repeat(self.lengths)
        letters = self.letters.astype(np.int64)

        def hash_halves(positions: np.ndarray) -> list[np.ndarray]:
            letter_hashes = mix64(combine(positions + 1, letters))
            return [
                row_sums(
                    letter_hashes * (positions < (lengths + round_up) // 2),
                    self.lengths,
                )
                for round_up in (0, 1)
            ]

        forward_positions = concat_ranges(0, self.lengths)
        return np.array(
            [
                hash_halves(forward_positions),
                hash_halves(lengths - 1 - forward_positions),
            ]
        )


class WordTrie:
    """A word index backed by a ``CountTrie``.

    A leaf's words are anagrams, and there may be many. One edit leaves the first or second half of a word
    intact, so each leaf is indexed by both halves, and only words with a matching half are compared in full.
    """

    def __init__(self, words: EncodedWords) -> None:
        self._words = words
        self._trie = CountTrie(words.vectors)
        self._lengths = words.vectors.sum(axis=0, dtype=np.int64)
        keys = np.concatenate(
            [combine(2 * words.leaves + side, words.halves[side, 0]) for side in (0, 1)]
        )
        self._keys, sizes = np.unique(keys, return_counts=True)
        self._holders = np.argsort(keys) % max(len(words.lengths), 1)
        self._offsets = lengths_to_offsets(sizes)

    def near(
        self, asked: EncodedWords
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (query word, indexed word) pairs one edit apart, and whether the reverse search also finds each."""
        for leaf_paths in self._trie.search(asked.vectors):
            for paths in map(
                leaf_paths.take,
                slice_by_size(asked.sizes[leaf_paths.vectors], _ITEMS_AT_ONCE),
            ):
                query_ids = asked.members(paths.vectors)
                paths = paths.take(parent_indices(asked.sizes[paths.vectors]))
                for probes, match_ids in self._verified(asked, query_ids, paths.starts):
                    yield query_ids[probes], match_ids, paths.spent[probes] == NOTHING

    def _verified(
        self, asked: EncodedWords, query_ids: np.ndarray, leaves: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Probe each leaf with its query word, and yield (probe index, indexed word) pairs for verified matches."""
        halves = asked.halves[
            :, self._lengths[leaves] - asked.lengths[query_ids], query_ids
        ]
        for side, half in enumerate(halves):
            keys = index_in_sorted(combine(2 * leaves + side, half), self._keys)
            hits = np.flatnonzero(keys >= 0)
            starts = self._offsets[keys[hits]]
            sizes = self._offsets[keys[hits] + 1] - starts
            for batch in slice_by_size(
                sizes * (asked.lengths[query_ids[hits]] + 1), _ITEMS_AT_ONCE
            ):
                probes = hits[batch].repeat(sizes[batch])
                candidates = self._holders[concat_ranges(starts[batch], sizes[batch])]
                unseen = (side == 0) | (
                    halves[0, probes] != self._words.halves[0, 0, candidates]
                )
                to_verify = np.flatnonzero(
                    unseen & (self._words.leaves[candidates] == leaves[probes])
                )
                matches = to_verify[
                    _is_one_edit_apart(
                        asked,
                        query_ids[probes[to_verify]],
                        self._words,
                        candidates[to_verify],
                    )
                ]
                yield probes[matches], candidates[matches]


def _is_one_edit_apart(
    left: EncodedWords, left_ids: np.ndarray, right: EncodedWords, right_ids: np.ndarray
) -> np.ndarray:
    """Check if one substitution or insertion turns each left word into its right word, which must be no shorter."""
    lengths = left.lengths[left_ids]
    letters = left.letters[concat_ranges(left.starts[left_ids], lengths)]
    right_positions = concat_ranges(right.starts[right_ids], lengths)
    mismatches = letters != right.letters[right_positions]
    cumulative_mismatches = lengths_to_offsets(mismatches)
    after_gap = cumulative_mismatches[1:] > cumulative_mismatches[
        lengths_to_offsets(lengths)[:-1]
    ].repeat(lengths)
    shifted_mismatches = after_gap & (
        letters != right.letters.take(right_positions + 1, mode="clip")
    )
    is_longer = right.lengths[right_ids] > lengths
    return np.where(
        is_longer,
        row_sums(shifted_mismatches, lengths) == 0,
        row_sums(mismatches, lengths) == 1,
    )
