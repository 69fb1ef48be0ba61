"""Vectorized byte-pair encoding (BPE) merges over batches of text pieces.

Pieces are bucketed by length into padded token id matrices, each with a parallel matrix of adjacent-pair
ranks. At each step, every row merges its leftmost lowest-rank pair, shifts the remaining tokens left, and
looks up the two new pairs in a hash table. Rows with no remaining merges are removed from the matrix.
"""

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from shelfsmith.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    index_in,
    row_sums,
    mix64,
    to_list_array,
)

# Sentinel used both as matrix padding and as the rank of a pair that cannot be merged.
_NO_MERGE = np.iinfo(np.int32).max
_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512)


class PairTable:
    """A hash table mapping token id pairs to merged token ids, with vectorized linear probing."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray) -> None:
        self._mask = (8 << len(merged).bit_length()) - 1
        self._keys = np.full(self._mask + 1, -1, np.int64)
        self._merged = np.full(self._mask + 1, _NO_MERGE, np.int32)
        keys, slots = self._home(left, right)
        while len(keys):
            is_empty = self._keys[slots] < 0
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._merged[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) & self._mask

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merged token id, which is also its rank."""
        keys, slots = self._home(left.ravel(), right.ravel())
        slot_keys = self._keys[slots]
        collisions = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) & self._mask
            slot_keys = self._keys[slots[collisions]]
            collisions = collisions[(slot_keys != keys[collisions]) & (slot_keys >= 0)]
        return self._merged[slots].reshape(left.shape)

    def _home(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, mix64(keys) & self._mask


class BpeMerger:
    """Encodes pieces as token ids. A token's id is its rank, and the vocabulary must contain all 256 bytes."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs = PairTable(*np.array(merges, np.int32).reshape(-1, 3).T)

    def encode(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each piece. A piece in the vocabulary maps directly to its id."""
        data, lengths = from_binary(pieces)
        starts = lengths_to_offsets(lengths)[:-1]
        vocab_ids = index_in(pieces, self.tokens)
        # Each piece's token ids are left-aligned within its byte range.
        ids = np.full(len(data), _NO_MERGE, np.int32)
        ids[starts[vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]
        buckets = np.where(vocab_ids >= 0, -1, np.searchsorted(_WIDTHS, lengths))
        for bucket, width in enumerate(_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            valid_mask = np.arange(width) < lengths[rows, None]
            positions = (starts[rows, None] + np.arange(width))[valid_mask]
            matrix = np.full(valid_mask.shape, _NO_MERGE, np.int32)
            matrix[valid_mask] = self._byte_ids[data[positions]]
            ids[positions] = self._merge_rows(matrix)[valid_mask]
        for row in np.flatnonzero(buckets == len(_WIDTHS)):
            merged = self._merge_long(pieces[row].as_py())
            ids[starts[row] : starts[row] + len(merged)] = merged
        return to_list_array(ids[ids != _NO_MERGE], row_sums(ids != _NO_MERGE, lengths))

    def _merge_rows(self, matrix: np.ndarray) -> np.ndarray:
        result = np.full_like(matrix, _NO_MERGE)
        rows = np.arange(len(matrix))
        # The padding column is the last token's right neighbour and, by wraparound, the first token's left one.
        ids = np.pad(matrix, [(0, 0), (0, 1)], constant_values=_NO_MERGE)
        ranks = self._pairs.look_up(ids, np.roll(ids, -1, axis=1))
        while len(rows):
            column = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(rows)), column]
            active = merged != _NO_MERGE
            if not active.all():
                result[rows[~active], : ids.shape[1] - 1] = ids[~active, :-1]
                rows, ids, ranks, column, merged = (
                    a[active] for a in (rows, ids, ranks, column, merged)
                )
            unshifted = np.arange(ids.shape[1] - 1) <= column[:, None]
            ids, ranks = (
                np.where(unshifted, values[:, :-1], values[:, 1:])
                for values in (ids, ranks)
            )
            row = np.arange(len(rows))
            ids[row, column] = merged
            ranks[row, column - 1] = self._pairs.look_up(ids[row, column - 1], merged)
            ranks[row, column] = self._pairs.look_up(merged, ids[row, column + 1])
        return result

    def _merge_long(self, piece: bytes) -> list[int]:
        """Apply the same merges using a heap, avoiding the matrix method's quadratic cost on long pieces."""
        size = len(piece)
        # Linked list indexed by token start: the end offset (0 once merged away) and the previous token's start.
        ends = [*range(1, size + 1), 0]
        prev_starts = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            if (
                start >= 0
                and (end := ends[ends[start]])
                and (token := piece[start:end]) in self._ranks
            ):
                heapq.heappush(heap, (self._ranks[token], start, end))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            if (middle := ends[start]) and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [self._ranks[piece[start:end]] for start, end in enumerate(ends) if end]
