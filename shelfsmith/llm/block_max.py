"""Block-max WAND (Ding and Suel, 2011) over one shard's posting lists.

A document is fully scored only if its upper bounds reach the threshold, the k-th best score so far. Pruning
uses progressively tighter and more expensive bounds: per-list maxima, per-block maxima within each list, and
the document's own posting scores quantized to one byte. Blocks are document index ranges shared by all
lists, so the pivot test is vectorized over documents and queries instead of run cursor by cursor. The blocks
and pivots with the highest bounds are evaluated first to raise the threshold early.

A short list has at most one posting per block on average, so its postings serve as its block maxima.
Scores are integer-valued, so all bounds and ties are exact.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shelfsmith.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    slice_by_size,
    stable_argsort,
    concat_ranges,
    to_binary,
)

BLOCK_SIZE = 64
_INITIAL_BLOCKS = 16
# Posting scores are quantized coarsely enough that the sum over this many lists fits in one byte.
_LISTS_PER_BYTE = 3
# Number of (query, document) pairs processed per batch. This bounds memory usage.
_PAIRS_PER_BATCH = 1 << 19
# Number of postings summed per batch during full scoring, sized to fit in the CPU cache.
_POSTINGS_PER_BATCH = 1 << 15

# Parallel arrays with one entry per hit: query index, document id and score.
SearchHits = tuple[np.ndarray, np.ndarray, np.ndarray]


class BlockMaxIndex:
    """A shard's scored posting lists, indexed by term id. ``scored`` counts full document evaluations."""

    def __init__(
        self, ids: np.ndarray, lengths: np.ndarray, docs: np.ndarray, scores: np.ndarray
    ) -> None:
        """Build the index. ``lengths`` holds each term's posting count; ``docs`` are indices into ``ids``."""
        self.scored = 0
        self._ids = ids
        self._blocks = -(-len(ids) // BLOCK_SIZE)
        self._width = self._blocks * BLOCK_SIZE
        self._list_max = np.zeros(len(lengths))
        self._list_max[lengths > 0] = np.maximum.reduceat(
            scores, lengths_to_offsets(lengths[lengths > 0])[:-1]
        )

        is_long = lengths > self._blocks
        in_long_list = np.repeat(is_long, lengths)
        # Arrow's take on a binary array is the fastest way to gather many short lists.
        self._posting = np.dtype([("score", np.float64), ("doc", docs.dtype)])
        short_postings = np.rec.fromarrays(
            [scores[~in_long_list], docs[~in_long_list]], self._posting
        )
        self._short = to_binary(short_postings, np.where(is_long, 0, lengths))

        # Long lists start at row 1. Row 0 is all zeros and pads queries that have fewer long lists.
        self._rows = (np.cumsum(is_long) * is_long).astype(np.int32)
        self._height = is_long.sum() + 1
        rows = np.repeat(self._rows[is_long], lengths[is_long])
        docs = docs[in_long_list]
        scores = scores[in_long_list]
        max_scores = np.ones(self._blocks)
        np.maximum.at(max_scores, docs // BLOCK_SIZE, scores)
        self._steps = np.ceil(max_scores / (255 // _LISTS_PER_BYTE))
        quantized = np.zeros((self._height, self._width), np.uint8)
        quantized[rows, docs] = np.ceil(scores / self._steps[docs // BLOCK_SIZE])
        self._rounded = quantized.reshape(-1, BLOCK_SIZE)
        self._block_max = self._rounded.max(axis=1).reshape(-1, self._blocks)
        # The sum of a document's posting scores bounds its score, regardless of query length.
        self._block_totals = (
            np.bincount(docs, scores, self._width).reshape(-1, BLOCK_SIZE).max(axis=1)
        )

        doc_order = stable_argsort(docs)
        self._doc_sizes = np.bincount(docs, minlength=self._width)
        self._doc_starts = lengths_to_offsets(self._doc_sizes)
        self._doc_rows = rows[doc_order]
        self._doc_scores = scores[doc_order]

    def top(
        self, terms: np.ndarray, k: int, min_score: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` hits for distinct terms that reach ``min_score``."""
        return self._search(
            terms, np.array([len(terms)]), k, np.array([min_score], np.float64)
        )[1:]

    def top_of_each(
        self, terms: np.ndarray, counts: np.ndarray, k: int, min_scores: np.ndarray
    ) -> Iterator[SearchHits]:
        """Yield the top ``k`` hits per query, in batches. ``counts`` holds each query's term count (>= 1)."""
        starts = lengths_to_offsets(counts)[:-1]
        # Batch together queries with a similar number of long lists to minimise padding.
        order = np.argsort(
            np.add.reduceat((self._rows > 0)[terms], starts, dtype=np.int32)
        )
        for chunk in slice_by_size(self._width + counts[order], _PAIRS_PER_BATCH):
            batch = order[chunk]
            batch_terms = terms.take(concat_ranges(starts[batch], counts[batch]))
            query, ids, scores = self._search(
                batch_terms, counts[batch], k, min_scores[batch]
            )
            yield batch[query], ids, scores

    def _search(
        self, terms: np.ndarray, counts: np.ndarray, k: int, min_scores: np.ndarray
    ) -> SearchHits:
        term_queries = parent_indices(counts)
        thresholds = np.maximum(min_scores, 1)
        can_match = (
            np.bincount(term_queries, self._list_max.take(terms), len(counts))
            >= thresholds
        )
        if not can_match.all():
            terms = terms[can_match[term_queries]]
            term_queries = term_queries[can_match[term_queries]]
            counts = counts * can_match
        short_scores = self._short_scores(terms, counts)
        rows = self._long_rows(terms, term_queries, len(counts))
        block_maxima = self._steps * _sum_quantized_rows(
            self._block_max, rows, np.arange(len(counts)), 0
        )
        block_bounds = short_scores.max(axis=2) + np.minimum(
            block_maxima, self._block_totals
        )
        term_mask = np.zeros((len(counts), self._height), bool)
        term_mask[np.arange(len(counts)), rows] = True

        def compute_upper_bounds(query: np.ndarray, block: np.ndarray) -> np.ndarray:
            bounds = (
                _sum_quantized_rows(self._rounded, rows * self._blocks, query, block)
                * self._steps[block, None]
            )
            bounds += short_scores[query, block]
            return bounds

        def compute_full_scores(query: np.ndarray, docs: np.ndarray) -> np.ndarray:
            return short_scores.take(query * self._width + docs) + self._long_scores(
                query, docs, term_mask
            )

        # For queries without a minimum score, seed the threshold from k documents in the highest-bound blocks.
        num_blocks = min(_INITIAL_BLOCKS, self._blocks)
        if 0 < k <= num_blocks * BLOCK_SIZE and len(
            unseeded := np.flatnonzero(can_match & (min_scores <= 0))
        ):
            blocks = np.argsort(-block_bounds[unseeded])[:, :num_blocks]
            bounds = compute_upper_bounds(
                unseeded.repeat(num_blocks), blocks.ravel()
            ).reshape(len(unseeded), -1)
            top_k = np.argpartition(bounds, -k)[:, -k:]
            docs = (
                np.take_along_axis(blocks, top_k // BLOCK_SIZE, axis=1) * BLOCK_SIZE
                + top_k % BLOCK_SIZE
            )
            kth_scores = (
                compute_full_scores(unseeded.repeat(k), docs.ravel())
                .reshape(-1, k)
                .min(axis=1)
            )
            thresholds[unseeded] = np.maximum(kth_scores, 1)

        block, query = np.nonzero(block_bounds.T >= thresholds)
        bounds = compute_upper_bounds(query, block)
        pair_idx, offset = np.divmod(
            np.flatnonzero(bounds >= thresholds[query, None]), BLOCK_SIZE
        )
        query, docs, bounds = (
            query[pair_idx],
            block[pair_idx] * BLOCK_SIZE + offset,
            bounds[pair_idx, offset],
        )

        # Score the top k pivots first, then prune any others whose bound is below the lowest of those scores.
        scores = np.zeros(len(docs))
        top_pivots = _top_k_per_query(query, bounds, docs, k)
        scores[top_pivots] = compute_full_scores(query[top_pivots], docs[top_pivots])
        if len(top_pivots) < len(docs):
            kth_scores = np.full(len(counts), np.inf)
            np.minimum.at(kth_scores, query[top_pivots], scores[top_pivots])
            needs_scoring = (scores == 0) & (bounds >= kth_scores[query])
            scores[needs_scoring] = compute_full_scores(
                query[needs_scoring], docs[needs_scoring]
            )
        is_hit = scores >= thresholds[query]
        query, ids, scores = query[is_hit], self._ids[docs[is_hit]], scores[is_hit]
        top_k = _top_k_per_query(query, scores, ids, k)
        return query[top_k], ids[top_k], scores[top_k]

    def _short_scores(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the partial scores from the short lists, indexed by query, block and document."""
        _, offsets, data = self._short.take(pa.array(terms)).buffers()
        ends = (
            np.frombuffer(offsets, np.int32, len(terms) + 1)[lengths_to_offsets(counts)]
            // self._posting.itemsize
        )
        postings = np.frombuffer(data, self._posting, ends[-1])
        flat_indices = np.repeat(np.arange(len(counts)) * self._width, np.diff(ends))
        flat_indices += postings["doc"]
        sums = np.bincount(flat_indices, postings["score"], len(counts) * self._width)
        return sums.reshape(len(counts), -1, BLOCK_SIZE)

    def _long_rows(
        self, terms: np.ndarray, term_queries: np.ndarray, num_queries: int
    ) -> np.ndarray:
        """Return the row indices of the long lists as a zero-padded matrix with one column per query."""
        term_rows = self._rows.take(terms)
        term_rows, term_queries = term_rows[term_rows > 0], term_queries[term_rows > 0]
        list_counts = np.bincount(term_queries, minlength=num_queries)
        rows = np.zeros(
            (-(-list_counts.max() // _LISTS_PER_BYTE) * _LISTS_PER_BYTE, num_queries),
            np.int64,
        )
        rows[concat_ranges(0, list_counts), term_queries] = term_rows
        return rows

    def _long_scores(
        self, query: np.ndarray, docs: np.ndarray, term_mask: np.ndarray
    ) -> np.ndarray:
        self.scored += len(docs)
        nonempty = np.flatnonzero(self._doc_sizes[docs])
        scores = np.zeros(len(docs))
        query = query[nonempty]
        starts = self._doc_starts[docs[nonempty]]
        lengths = self._doc_sizes[docs[nonempty]]
        for chunk in slice_by_size(lengths, _POSTINGS_PER_BATCH):
            postings = concat_ranges(starts[chunk], lengths[chunk])
            flat_indices = np.repeat(
                query[chunk] * self._height, lengths[chunk]
            ) + self._doc_rows.take(postings)
            term_scores = self._doc_scores.take(postings) * term_mask.take(flat_indices)
            scores[nonempty[chunk]] = np.add.reduceat(
                term_scores, lengths_to_offsets(lengths[chunk])[:-1]
            )
        return scores


def _sum_quantized_rows(
    table: np.ndarray, rows: np.ndarray, query: np.ndarray, offset: np.ndarray | int
) -> np.ndarray:
    """For each ``query``, sum the table rows at indices ``rows[:, query] + offset``."""
    total = np.zeros(
        (len(query), table.shape[1]),
        np.min_scalar_type(255 // _LISTS_PER_BYTE * len(rows)),
    )
    groups_per_batch = max(_PAIRS_PER_BATCH // max(total.size * _LISTS_PER_BYTE, 1), 1)
    for start in range(0, len(rows), groups_per_batch * _LISTS_PER_BYTE):
        row_indices = rows[start : start + groups_per_batch * _LISTS_PER_BYTE].take(
            query, axis=1
        )
        gathered = table.take(row_indices + offset, axis=0)
        grouped = gathered.reshape(
            _LISTS_PER_BYTE, len(gathered) // _LISTS_PER_BYTE, *total.shape
        )
        sums = np.add.reduce(grouped, dtype=np.uint8)
        total += np.add.reduce(sums, dtype=total.dtype) if len(sums) > 1 else sums[0]
    return total


def _top_k_per_query(
    query: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top ``k`` scores, highest first, breaking ties by lowest id."""
    return np.lexsort([ids, -scores, query])[concat_ranges(0, np.bincount(query)) < k]
