"""One partition of a suffix tree: complete subtrees that a single task counts, prunes and uses for scoring.

A subtree is rooted at a context whose parent is in the tree top, and contains all longer contexts with that
suffix. Given the counts in the tree top, it depends only on the tokens that follow its root context.

Tokens are stored as columns: top state, word, the ``max_depth`` context words preceding that state (most
recent first), document id, training count and scoring count.
"""

from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from shelfsmith.llm.arrays import (
    SCORE_UNIT,
    combine,
    parent_indices,
    row_sums,
    run_starts,
    stable_argsort,
    concat_ranges,
    to_list_array,
)
from shelfsmith.llm.bundles import (
    sum_consecutive_by_key,
    sum_by_key,
    encode_bundles,
    encode_bundles_from_entries,
)
from shelfsmith.llm.suffix_tree import (
    NO_WORD,
    Grams,
    TreeParams,
    FrequentWordCodec,
    Top,
)

# The columns of ``Subtrees.sums``. Costs are negative log10 probabilities, in multiples of ``SCORE_UNIT``.
SCORE_SUM_COLUMNS = ("doc_id", "state", "n_tokens", "n_known", "base_cost", "cost")


class SharedTreeTop(NamedTuple):
    """The tree top shared by all tasks, with token (``totals``) and distinct word (``kinds``) counts per state."""

    rules: TreeParams
    top: Top
    totals: np.ndarray
    kinds: np.ndarray
    short: FrequentWordCodec

    @property
    def width(self) -> int:
        """The number of columns in a token row."""
        return self.rules.max_depth + 5

    def deal(self, grams: Grams, wave: int) -> list[pa.RecordBatch]:
        """Partition one wave's tokens into bundles. A token's partition depends only on its content."""
        top = self.top
        size = len(grams.texts)
        words = self.short.shorten(grams.words)
        states = top.states_of(grams)
        # Offsets into the flattened codes. Out-of-range offsets are clipped to the ``NO_WORD`` row.
        branch_offsets = ((top.depths + 1) * size).take(states) + np.arange(size)
        branch_codes = grams.codes.take(branch_offsets)

        def gather_codes(indices: np.ndarray) -> list[np.ndarray]:
            offsets = branch_offsets.take(indices)
            history = (
                grams.codes.take(offsets + n * size, mode="clip")
                for n in range(self.rules.max_depth)
            )
            return [grams.codes[0].take(indices), *history]

        in_wave = (top.waves_of(grams.words) == wave) & (grams.words != NO_WORD)
        indices = np.flatnonzero(in_wave.take(branch_codes))
        wave_states = states.take(indices)
        codes = gather_codes(indices)
        texts = grams.texts.take(indices)
        routes = top.routes_of(
            wave_states, grams.words.take(branch_codes.take(indices))
        )
        order = stable_argsort(routes)
        encoded_states = pa.array(wave_states).dictionary_encode()
        state_table = encoded_states.dictionary.to_numpy()[None], [
            encoded_states.indices.to_numpy()
        ]
        tables = state_table, (words[None], codes), (grams.uses, [texts])
        sorted_tables = (
            (table, [idx.take(order) for idx in index_arrays])
            for table, index_arrays in tables
        )
        subtree_bundles = encode_bundles_from_entries(
            routes.take(order), *sorted_tables
        )

        # A token whose full context is in the tree top has no subtree, so it can go to any partition. Only
        # these tokens can repeat without bound, since a large subtree would be part of the tree top.
        indices = np.flatnonzero(branch_codes == NO_WORD)
        keys = combine(
            grams.uses[0, grams.texts[indices]], grams.words[grams.codes[0, indices]]
        )
        indices, keys = (
            column.compress(top.waves_of(keys) == wave) for column in (indices, keys)
        )
        routes = top.routes_of(states[indices], keys)
        uses = grams.uses[:, grams.texts[indices]]
        top_only_tokens = np.stack(
            [routes, states[indices], *map(words.take, gather_codes(indices)), *uses]
        )
        aggregated = sum_by_key(top_only_tokens, keys=self.width - 1)
        return [subtree_bundles, encode_bundles(aggregated[0], aggregated[1:])]


class Questions(NamedTuple):
    """A partition's count lookups: distinct (top state, word) pairs and the ``routes`` to their counts.

    ``of_token`` maps each token to its lookup. ``in_order`` holds the token indices sorted by state and word.
    """

    states: np.ndarray
    words: np.ndarray
    routes: np.ndarray
    of_token: np.ndarray
    in_order: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray, shared_top: SharedTreeTop) -> "Questions":
        """Build the lookups, sorted by route in an order that is independent of the token order."""
        states, words = tokens[:2]
        word_ids = shared_top.short.number(words)
        token_order = stable_argsort(
            keys := (states - states.min()) * (word_ids.max() + 1) + word_ids
        )
        starts = run_starts(keys.take(token_order))
        first_tokens = token_order.take(starts)
        routes = (
            shared_top.short.restore(words.take(first_tokens)) % shared_top.top.parts
        )
        order = stable_argsort(routes)
        token_to_lookup = np.empty(len(words), np.int64)
        token_to_lookup[token_order] = stable_argsort(order).repeat(
            np.diff(starts, append=len(words))
        )
        return cls(
            states[first_tokens[order]],
            words[first_tokens[order]],
            routes[order],
            token_to_lookup,
            token_order,
        )


class _ProbabilityEstimate(NamedTuple):
    """Full-count (``whole``) and leave-one-out (``left_out``) token probabilities.

    The divergence test uses the leave-one-out estimate. Otherwise any low-count context would appear to
    diverge from its parent through sampling noise alone.
    """

    whole: np.ndarray
    left_out: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        return _ProbabilityEstimate(
            self.whole.take(indices), self.left_out.take(indices)
        )

    def refined(
        self,
        counts: np.ndarray,
        totals: np.ndarray,
        num_distinct: np.ndarray,
        discount: float,
    ) -> Self:
        """Return the estimate one level deeper. It is unchanged for contexts with no tokens."""
        leave_one_out = _smooth_probabilities(
            counts - 1,
            totals - 1,
            num_distinct - (counts == 1),
            self.left_out,
            discount,
        )
        return _ProbabilityEstimate(
            _smooth_probabilities(counts, totals, num_distinct, self.whole, discount),
            leave_one_out,
        )


class _Level(NamedTuple):
    """One subtree level.

    ``retained`` and ``parents`` are per context. The other fields are per token following a candidate context.
    """

    retained: np.ndarray
    parents: np.ndarray
    places: np.ndarray
    contexts: np.ndarray
    probabilities: np.ndarray


class Subtrees:
    """A partition's fitted subtrees. ``path_counts`` has each lookup's count at every depth of its state's path."""

    def __init__(
        self, tokens: np.ndarray, path_counts: np.ndarray, shared_top: SharedTreeTop
    ) -> None:
        self._tokens = tokens
        self._trunk = shared_top
        self._questions = Questions.of(tokens, shared_top)
        self._word_counts = path_counts[0]
        self._gains = np.zeros(len(shared_top.totals))
        self._in_top: list[np.ndarray] = []
        levels = self._grow(self._descend_top(path_counts))
        for child_level, level in pairwise(reversed(levels)):
            level.retained[child_level.parents[child_level.retained]] = True
        for level in levels[:1]:
            self._gains[level.parents[level.retained]] = np.inf

        # Per token: the depth of its longest retained context below the tree top, and its probability.
        self._lengths = np.zeros(tokens.shape[1], np.int32)
        self._probabilities = np.ones(tokens.shape[1])
        for length, level in enumerate(levels, start=1):
            retained = np.flatnonzero(level.retained.take(level.contexts))
            indices = level.places.take(retained)
            self._lengths[indices], self._probabilities[indices] = (
                length,
                level.probabilities.take(retained),
            )

    def gains(self) -> pa.Table:
        """Return each top ``state``'s log-likelihood gain in this partition, or infinity if a subtree needs it."""
        states = np.flatnonzero(self._gains)
        return pa.table({"state": states, "gain": self._gains[states]})

    def sums(self) -> np.ndarray:
        """Aggregate the scored tokens into ``SCORE_SUM_COLUMNS``. A row applies only if its state is retained.

        Whether a top state is retained depends on all partitions. Unless a local subtree guarantees it, a
        token is scored with a shorter state, and each longer state's cost delta is emitted as a separate row.
        """
        top = self._trunk.top
        lookup_ids = self._questions.of_token
        states, *_, doc_ids, _, score_counts = self._tokens
        retained_depths = top.kept_depths(self._gains == np.inf).take(states)
        top_costs = _to_log_costs(np.array(self._in_top))
        costs = np.where(
            self._lengths > 0,
            _to_log_costs(self._probabilities),
            top_costs[retained_depths, lookup_ids],
        )
        add_one_probs = (self._word_counts + 1) / (
            self._trunk.totals[0] + self._trunk.kinds[0] + 1
        )
        metrics = (
            1,
            (self._word_counts > 0).take(lookup_ids),
            _to_log_costs(add_one_probs).take(lookup_ids),
            costs,
        )
        starts = run_starts(doc_ids)
        totals = (np.add.reduceat(score_counts * metric, starts) for metric in metrics)
        rows = [np.stack([doc_ids.take(starts), np.zeros_like(starts), *totals])]

        indices = np.flatnonzero(retained_depths < top.depths.take(states))
        for depth in range(1, len(top_costs)):
            pending = indices[
                (retained_depths[indices] < depth)
                & (depth <= top.depths[states[indices]])
            ]
            deltas = np.zeros((len(SCORE_SUM_COLUMNS), len(pending)), np.int64)
            deltas[0], deltas[1] = doc_ids[pending], top.paths[depth, states[pending]]
            deltas[-1] = (
                score_counts[pending]
                * (top_costs[depth] - top_costs[depth - 1])[lookup_ids[pending]]
            )
            rows.append(sum_consecutive_by_key(deltas, keys=2))
        sums = np.hstack(rows)
        return sums.compress(sums[2:].any(axis=0), axis=1)

    def counts(self) -> pa.Table:
        """Return training counts by ``word`` and longest ``context``, assuming the top ``state`` is retained."""
        top = self._trunk.top
        codec = self._trunk.short
        is_training = self._tokens[-2] > 0
        states, words, *history, _, train_counts, _ = self._tokens.compress(
            is_training, axis=1
        )
        pruned = (
            np.where(self._lengths[is_training] > level, column, NO_WORD)
            for level, column in enumerate(history)
        )
        states, words, *history, counts = sum_by_key(
            np.stack([states, words, *pruned, train_counts]), len(history) + 2
        )
        top_words = top.words[top.paths[:, states]] * (
            np.arange(len(top.paths))[:, None] <= top.depths[states]
        )
        context_words = np.vstack([top_words, *map(codec.restore, history)]).T
        contexts = to_list_array(
            context_words[context_words != NO_WORD],
            (context_words != NO_WORD).sum(axis=1),
        )
        return pa.table(
            {
                "context": contexts,
                "word": codec.restore(words),
                "count": counts,
                "state": states,
            }
        )

    def _descend_top(self, path_counts: np.ndarray) -> _ProbabilityEstimate:
        shared_top = self._trunk
        lookup_states = self._questions.states
        train_counts = np.bincount(self._questions.of_token, self._tokens[-2])
        uniform = np.full(len(lookup_states), 1 / (shared_top.kinds[0] + 1))
        backoff = _ProbabilityEstimate(uniform, uniform)
        for depth, (counts, path) in enumerate(zip(path_counts, shared_top.top.paths)):
            states = path.take(lookup_states)
            totals = shared_top.totals.take(states) * (
                shared_top.top.depths.take(lookup_states) >= depth
            )
            estimate = backoff.refined(
                counts, totals, shared_top.kinds.take(states), shared_top.rules.discount
            )
            np.add.at(
                self._gains,
                states,
                train_counts * np.log(estimate.left_out / backoff.left_out),
            )
            self._in_top.append(estimate.whole)
            backoff = estimate
        return backoff

    def _grow(self, backoff: _ProbabilityEstimate) -> list[_Level]:
        """Grow the subtrees level by level.

        An *entry* is a (context, word) pair. Its tokens stay contiguous, so each level needs one stable sort.
        """
        params, indices, levels = self._trunk.rules, self._questions.in_order, []
        states, _, *history, _, train_counts, _ = self._tokens
        parents, entries = states.take(indices), self._questions.of_token.take(indices)
        for column in history:
            word_ids = self._trunk.short.number(column.take(indices))
            bits = int(word_ids.max(initial=0)).bit_length()
            order = stable_argsort(keys := parents << bits | word_ids)
            keys, indices, entries = (
                array.take(order) for array in (keys, indices, entries)
            )
            entry_starts = run_starts(keys, entries)
            keys, sizes = keys.take(entry_starts), np.diff(
                entry_starts, append=len(indices)
            )
            context_starts, counts = run_starts(keys), row_sums(
                train_counts.take(indices), sizes
            ).astype(np.float64)
            contexts, keys = parent_indices(
                np.diff(context_starts, append=len(keys))
            ), keys.take(context_starts)
            totals = np.bincount(contexts, counts)
            is_candidate = (totals >= params.min_count) & (
                keys & (1 << bits) - 1 != NO_WORD
            )

            active = np.flatnonzero(is_candidate.take(contexts))
            entry_starts, sizes, counts, contexts = (
                array.take(active) for array in (entry_starts, sizes, counts, contexts)
            )
            backoff = backoff.take(entries.take(entry_starts))
            num_distinct = np.bincount(contexts, counts > 0)
            estimate = backoff.refined(
                counts,
                totals.take(contexts),
                num_distinct.take(contexts),
                params.discount,
            )
            gains = np.bincount(
                contexts,
                counts * np.log(estimate.left_out / backoff.left_out),
                len(totals),
            )

            indices, entries, backoff = (
                indices.take(concat_ranges(entry_starts, sizes)),
                parent_indices(sizes),
                estimate,
            )
            parents = contexts.take(entries)
            retained = is_candidate & params.retains(totals, gains)
            levels.append(
                _Level(
                    retained,
                    keys >> bits,
                    indices,
                    parents,
                    estimate.whole.take(entries),
                )
            )
        return levels


def _smooth_probabilities(
    counts: np.ndarray,
    totals: np.ndarray,
    num_distinct: np.ndarray,
    backoff: np.ndarray,
    discount: float,
) -> np.ndarray:
    mass = np.maximum(counts - discount, 0) + discount * num_distinct * backoff
    return np.divide(mass, totals, out=backoff.copy(), where=totals > 0)


def _to_log_costs(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) / -SCORE_UNIT).astype(np.int64)
