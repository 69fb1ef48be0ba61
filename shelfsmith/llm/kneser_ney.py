"""Language models for ordinary and toxic text that back off to shared counts.

A term is predicted from the previous term, backing off to a byte-level model that predicts each byte from the
previous seven in the term. A stem is thus recognised even with suffixes unseen in training. In backoff order,
the levels are per-class term bigrams, per-class byte n-grams, n-grams pooled over both classes, byte bigrams
and byte unigrams. Every level uses absolute discounting and is interpolated with the next.

Only distinctive expressions have counts at the per-class levels. As in Kneser-Ney smoothing, an n-gram stored
at a level contributes a count of one to the level below. Any other n-gram contributes its full count (Siivola,
Hirsimäki and Virpioja, 2007). Both classes thus model rare expressions with the same shared counts, and
sampling noise between two small corpora cancels out of the comparison.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfsmith.llm.arrays import (
    combine,
    from_binary,
    lengths_to_offsets,
    index_in,
    index_in_sorted,
    run_starts,
    concat_ranges,
)
from shelfsmith.llm.words import term_tokens

GRAM, TERM, PAIR = range(3)
_GRAM_BYTES = 8


class BackoffLevel(NamedTuple):
    """P(symbol | context) = ``mass`` of the pair + ``backoff`` of the context × the next level's probability.

    Both tables have one column per class, ordinary first, or a single shared column. Their last row is the
    default for unseen entries.
    """

    expressions: np.ndarray
    mass: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray


class ClassModels(NamedTuple):
    """The backoff levels of both models. N-grams are sorted; ``byte_pairs`` is a dense byte bigram table."""

    pairs: BackoffLevel
    own_grams: BackoffLevel
    shared_grams: BackoffLevel
    byte_pairs: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's natural log-likelihood per class, and its token count including the end token."""
        tokens = term_tokens(texts).with_ends()
        grams, lengths = byte_grams(tokens.spellings)
        term_log_probs = np.add.reduceat(
            np.log(self.byte_probabilities(grams)), lengths_to_offsets(lengths)[:-1]
        )
        # Rolling puts an end token before every text, where it serves as the start token.
        previous = np.roll(tokens.codes, 1)
        context_idx = index_in(tokens.hashes, self.pairs.contexts)[previous]
        log_probs = term_log_probs.take(tokens.codes, axis=0) + np.log(
            self.pairs.backoff
        ).take(context_idx, axis=0)
        pair_keys = combine(tokens.hashes[previous], tokens.hashes[tokens.codes])
        pair_idx = index_in(pair_keys, self.pairs.expressions)
        log_probs[pair_idx >= 0] = np.logaddexp(
            log_probs[pair_idx >= 0], _log(self.pairs.mass[pair_idx[pair_idx >= 0]])
        )
        return (
            np.add.reduceat(log_probs, lengths_to_offsets(tokens.counts)[:-1]),
            tokens.counts,
        )

    def byte_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Return the per-class probability of each n-gram's last byte given its preceding bytes."""
        grams, inverse = np.unique(grams, return_inverse=True)
        probabilities = self.byte_pairs.take(grams & 0xFFFF)[:, None]
        for level in (self.shared_grams, self.own_grams):
            mass = level.mass.take(index_in_sorted(grams, level.expressions), axis=0)
            backoff = level.backoff.take(
                index_in_sorted(grams >> 8, level.contexts), axis=0
            )
            probabilities = mass + backoff * probabilities
        return probabilities.take(inverse, axis=0)


def byte_grams(terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte of each space-terminated term, with up to seven preceding bytes, into one integer."""
    data, sizes = from_binary(terms)
    terminated = np.insert(data, lengths_to_offsets(sizes)[1:], ord(" "))
    padded = bytes(_GRAM_BYTES - 1) + terminated.tobytes()
    windows = np.ndarray(len(terminated), ">i8", padded, strides=1)
    masks = np.array([(1 << 8 * size) - 1 for size in range(_GRAM_BYTES)] + [-1])
    return windows & masks.take(concat_ranges(1, sizes + 1), mode="clip"), sizes + 1


def estimate_class_models(
    grams: pa.Table, terms_and_pairs: pa.Table, discount: float, g_threshold: float
) -> ClassModels:
    """Estimate both models from rows of ``symbol``, ``distinctive`` and per-class counts.

    ``grams`` must be sorted. ``terms_and_pairs`` also has a ``kind``, and each pair has its ``previous`` term.
    A distinctive n-gram is kept at the per-class level if the classes also differ on its last byte: either the
    G-test statistic exceeds ``g_threshold``, or its context occurs in only one class.
    """
    terms, pairs = (
        terms_and_pairs.filter(terms_and_pairs["kind"].to_numpy() == kind)
        for kind in (TERM, PAIR)
    )
    return ClassModels(
        _build_pair_level(pairs, terms, discount),
        *_build_gram_levels(grams, discount, g_threshold),
        _byte_bigram_probabilities(grams["symbol"].to_numpy(), discount),
    )


def _build_pair_level(
    pairs: pa.Table, terms: pa.Table, discount: float
) -> BackoffLevel:
    pairs = pairs.sort_by("previous")
    previous = pairs["previous"].to_numpy()
    totals = _counts_by_class(terms)[index_in(previous, terms["symbol"].to_numpy())]
    mass = _discounted_probabilities(_counts_by_class(pairs), totals, discount)
    return _build_level(combine(previous, pairs["symbol"].to_numpy()), previous, mass)


def _build_gram_levels(
    rows: pa.Table, discount: float, g_threshold: float
) -> tuple[BackoffLevel, BackoffLevel]:
    """Build the per-class and shared backoff levels from sorted n-grams."""
    grams = rows["symbol"].to_numpy()
    counts = _counts_by_class(rows)
    candidates = np.flatnonzero(rows["distinctive"].to_numpy())
    totals = _context_totals(grams >> 8, counts)[candidates]
    differs = (_g_test(counts[candidates], totals) > g_threshold) | (
        totals.min(axis=1) == 0
    )
    selected = candidates[differs]
    class_level = _build_level(
        grams[selected],
        grams[selected] >> 8,
        _discounted_probabilities(counts[selected], totals[differs], discount),
    )

    counts[selected] = counts[selected] > 0
    counts = counts.sum(axis=1, keepdims=True)
    return class_level, _build_level(
        grams,
        grams >> 8,
        _discounted_probabilities(
            counts, _context_totals(grams >> 8, counts), discount
        ),
    )


def _byte_bigram_probabilities(grams: np.ndarray, discount: float) -> np.ndarray:
    bigram_counts = np.bincount(grams & 0xFFFF, minlength=1 << 16).reshape(256, 256)
    probabilities = np.full(256, 1 / 256)
    for continuations in ((bigram_counts > 0).sum(axis=0), bigram_counts):
        mass = _discounted_probabilities(
            continuations, continuations.sum(axis=-1, keepdims=True), discount
        )
        probabilities = mass + (1 - mass.sum(axis=-1, keepdims=True)) * probabilities
    return probabilities


def _g_test(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return each row's G-test statistic for a difference in ``counts / totals`` between the classes."""

    def log_likelihood(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
        return sum(
            n * np.log(np.maximum(n, 1) / np.maximum(trials, 1))
            for n in (successes, trials - successes)
        )

    unpooled_log_likelihood = log_likelihood(counts, totals).sum(axis=1)
    return 2 * (
        unpooled_log_likelihood - log_likelihood(counts.sum(axis=1), totals.sum(axis=1))
    )


def _build_level(
    expressions: np.ndarray, contexts: np.ndarray, mass: np.ndarray
) -> BackoffLevel:
    """Build a backoff level from expressions sorted by their ``contexts``."""
    starts = run_starts(contexts)
    mass = np.pad(mass, [(0, 1), (0, 0)])
    backoff = 1 - np.add.reduceat(mass, np.append(starts, len(contexts)))
    return BackoffLevel(expressions, mass, contexts[starts], backoff)


def _discounted_probabilities(
    counts: np.ndarray, totals: np.ndarray, discount: float
) -> np.ndarray:
    return np.maximum(counts - discount, 0) / np.maximum(totals, 1)


def _context_totals(contexts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    starts = run_starts(contexts)
    return np.add.reduceat(counts, starts).repeat(
        np.diff(starts, append=len(contexts)), axis=0
    )


def _counts_by_class(rows: pa.Table) -> np.ndarray:
    return np.column_stack([rows["ordinary"].to_numpy(), rows["toxic"].to_numpy()])


def _log(values: np.ndarray) -> np.ndarray:
    return np.log(values, out=np.full_like(values, -np.inf), where=values > 0)
