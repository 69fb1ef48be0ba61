"""Parameters, input encoding and top-tree partitioning for a probabilistic suffix tree.

A *context* is a sequence of preceding tokens, most recent first. Its parent is the context without its oldest
token. Its next-token distribution uses absolute discounting, interpolated with its parent's distribution. The
empty context is interpolated with a uniform distribution over the vocabulary plus one unknown token.

A few high-frequency contexts precede too many tokens to fit in one task. They form the *top tree*, and their
indices are called *states*. State 0 is the empty context.

Reference: Ron, Singer and Tishby (1996).
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfsmith.llm.arrays import (
    combine,
    from_list_array,
    lengths_to_offsets,
    parent_indices,
    index_in_sorted,
    mix64,
    concat_ranges,
)
from shelfsmith.llm.words import word_tokens

# Padding for positions past the end of a context, used as both a hash and a dictionary code.
NO_WORD = 0
TOKENIZED_SCHEMA = "words binary, codes binary, texts binary"
_WAVES = 4


class TreeParams(NamedTuple):
    """The parameters of ``fit_language_model``."""

    max_depth: int
    min_count: int
    min_divergence: float
    discount: float
    part_tokens: int

    def retains(self, totals: np.ndarray, gains: np.ndarray) -> np.ndarray:
        """Test each context's divergence, given its token count and its gain over its parent in nats."""
        return (totals >= self.min_count) & (
            gains >= self.min_divergence * np.maximum(totals, 1)
        )


def tokenized(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Tokenize rows of ``text``, ``doc_id``, ``learned`` and ``scored`` into one fast-to-deserialize row."""
    tokens = word_tokens(chunk["text"]).with_ends()
    hashes, inverse = np.unique(tokens.hashes, return_inverse=True)
    codes = (inverse + 1).astype(np.int32).take(tokens.codes)
    metadata = np.concatenate(
        [tokens.counts, *(chunk[name] for name in ("doc_id", "learned", "scored"))]
    )
    return pa.record_batch(
        list(map(_to_byte_planes, (hashes, codes, metadata))),
        ["words", "codes", "texts"],
    )


class Grams(NamedTuple):
    """A batch of tokens with their contexts and source texts.

    ``codes`` indexes the hashes in ``words``. Its first row holds the tokens, subsequent rows hold
    progressively older context words, and the last row is all ``NO_WORD``. ``texts`` indexes the columns of
    ``uses``, whose rows hold each text's document id and how many times it is trained on and scored.
    """

    words: np.ndarray
    codes: np.ndarray
    texts: np.ndarray
    uses: np.ndarray

    @classmethod
    def of_texts(cls, row: pa.RecordBatch, max_depth: int) -> "Grams":
        """Build n-grams for every token in a row produced by ``tokenized``."""
        hashes, metadata = (
            _from_byte_planes(row[name][0], np.int64) for name in ("words", "texts")
        )
        (lengths, *uses), tokens = metadata.reshape(4, -1), _from_byte_planes(
            row["codes"][0], np.int32
        )
        codes = np.zeros((max_depth + 2, len(tokens)), np.int32)
        codes[0] = tokens
        for depth in range(1, max_depth + 1):
            codes[depth, 1:] = codes[depth - 1, :-1]
            # The end token doubles as the start-of-text marker, and contexts never extend past it.
            codes[depth, lengths_to_offsets(lengths)[:-1]] = (
                tokens[-1] if depth == 1 else NO_WORD
            )
        return cls(
            np.append(NO_WORD, hashes), codes, parent_indices(lengths), np.stack(uses)
        )

    @classmethod
    def of_counts(cls, rows: pa.RecordBatch, max_depth: int) -> "Grams":
        """Build training n-grams from a model's rows of ``context``, ``word`` and ``count``."""
        history, depths = from_list_array(rows["context"])
        words, inverse = np.unique(
            np.append(rows["word"].to_numpy(), history.to_numpy()), return_inverse=True
        )
        codes = np.zeros((max_depth + 2, len(rows)), np.int32)
        zeros = np.zeros(len(rows), np.int64)
        codes[0], codes[concat_ranges(1, depths), parent_indices(depths)] = np.split(
            inverse + 1, [len(rows)]
        )
        uses = np.stack([zeros, rows["count"].to_numpy(), zeros])
        return cls(np.append(NO_WORD, words), codes, np.arange(len(rows)), uses)

    def contexts(self, positions: np.ndarray) -> pa.RecordBatch:
        """Return the hash, parent hash, oldest word and depth of every context at the token ``positions``."""
        contexts = np.zeros(len(positions), np.int64)
        levels = [np.zeros((4, len(positions)), np.int64)]
        for depth, codes in enumerate(self.codes[1:-1], start=1):
            has_word = codes[positions] != NO_WORD
            positions = positions[has_word]
            parents = contexts[has_word]
            words = self.words[codes[positions]]
            contexts = combine(parents, words)
            levels.append(
                np.stack([contexts, parents, words, np.full(len(positions), depth)])
            )
        return pa.record_batch(
            list(np.hstack(levels)), ["context", "parent", "word", "depth"]
        )


class Top(NamedTuple):
    """The high-frequency contexts and the partitioning of the tokens that follow them.

    ``contexts`` holds the sorted hashes of states 1 and up, and ``alphabet`` their distinct words. For each
    state, ``words`` holds its oldest word and ``paths`` its suffix at every depth, padded with the state
    itself beyond its own depth.

    Shuffled tokens use more disk than the source texts, so a large corpus's partitions (``parts``) are built
    in several passes (``waves``). Each wave is range partitioned: every state gets a contiguous range
    proportional to its token count. A partition therefore spans few states, however large the top tree is.
    """

    contexts: np.ndarray
    alphabet: np.ndarray
    words: np.ndarray
    depths: np.ndarray
    paths: np.ndarray
    bounds: np.ndarray
    parts: int
    waves: int

    @classmethod
    def of_sample(
        cls, sample: pa.Table, samples_per_partition: float, min_partitions: int
    ) -> "Top":
        """Build the top tree from a sample's frequent ``Grams.contexts`` rows, each with its sample ``count``."""
        num_tokens = sample["count"].to_numpy().max(initial=0)
        sample = sample.filter(sample["depth"].to_numpy() > 0).sort_by("context")
        contexts = sample["context"].to_numpy()
        parents = np.append(
            0, index_in_sorted(sample["parent"].to_numpy(), contexts) + 1
        )
        words, depths = (
            np.append(0, sample[name].to_numpy()) for name in ("word", "depth")
        )

        paths = [np.arange(len(depths))]
        for depth in reversed(range(depths.max())):
            paths.insert(
                0, np.where(depths[paths[0]] > depth, parents[paths[0]], paths[0])
            )

        counts = np.append(num_tokens, sample["count"].to_numpy())
        # Add-one smoothing reserves a range for states whose tokens were all missed by the sample.
        bounds = lengths_to_offsets(
            counts
            - np.bincount(parents[1:], counts[1:], len(counts)).astype(np.int64)
            + 1
        )
        num_partitions = max(
            min_partitions, math.ceil(bounds[-1] / samples_per_partition)
        )
        waves = _WAVES if num_partitions > min_partitions else 1
        scaled_bounds = bounds * (math.ceil(num_partitions / waves) / bounds[-1])
        alphabet = np.unique(words[1:])
        return cls(
            contexts,
            alphabet,
            words,
            depths,
            np.array(paths, np.int32),
            scaled_bounds,
            num_partitions,
            waves,
        )

    def states_of(self, grams: Grams) -> np.ndarray:
        """Return the state of each token's longest context suffix in the top tree."""
        is_frequent = index_in_sorted(grams.words, self.alphabet) >= 0
        unigram_hashes = combine(np.zeros_like(grams.words), grams.words)
        states = (index_in_sorted(unigram_hashes, self.contexts) + 1).take(
            grams.codes[1]
        )
        positions = np.flatnonzero(states > 0)
        for codes in grams.codes[2 : len(self.paths)]:
            positions = positions.compress(is_frequent.take(codes.take(positions)))
            child_hashes = combine(
                self.contexts[states[positions] - 1], grams.words[codes[positions]]
            )
            child_states = index_in_sorted(child_hashes, self.contexts) + 1
            positions = positions.compress(child_states > 0)
            states[positions] = child_states.compress(child_states > 0)
        return states

    def waves_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the wave index of each hashed key."""
        return (keys & 0xFFFFFFFF) * self.waves >> 32

    def routes_of(self, states: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Map each hashed key into its state's range and return its partition index within the wave."""
        fractions = (mix64(keys) & 0xFFFFFFFF) * 2.0**-32
        starts = self.bounds.take(states)
        return (starts + fractions * (self.bounds.take(states + 1) - starts)).astype(
            np.int64
        )

    def kept_depths(self, selected_states: np.ndarray) -> np.ndarray:
        """Return the depth of each state's longest suffix among ``selected_states`` and their suffixes."""
        is_retained = np.zeros(len(self.depths), bool)
        is_retained[self.paths[:, selected_states]] = True
        return np.minimum(is_retained.take(self.paths[1:]).sum(axis=0), self.depths)


class FrequentWordCodec:
    """Encodes frequent words as their frequency ranks, purely to reduce row size. Other words stay hashes."""

    def __init__(self, hashes_by_frequency: np.ndarray) -> None:
        self._hashes = np.append(NO_WORD, hashes_by_frequency)
        self._sorted, self._ranks = np.unique(self._hashes, return_index=True)

    def shorten(self, hashes: np.ndarray) -> np.ndarray:
        """Replace the hashes of frequent words with their ranks."""
        indices = index_in_sorted(hashes, self._sorted)
        return np.where(indices >= 0, self._ranks.take(indices), hashes)

    def restore(self, encoded: np.ndarray) -> np.ndarray:
        """Decode the output of ``shorten`` back to word hashes."""
        return np.where(
            self._is_rank(encoded), self._hashes.take(encoded, mode="clip"), encoded
        )

    def number(self, encoded: np.ndarray) -> np.ndarray:
        """Map encoded words to small integer ids, one per distinct word. ``NO_WORD`` is unchanged."""
        rare_indices = np.flatnonzero(~self._is_rank(encoded))
        ids = encoded.copy()
        ids[rare_indices] = (
            len(self._hashes)
            + np.unique(encoded.take(rare_indices), return_inverse=True)[1]
        )
        return ids

    def _is_rank(self, encoded: np.ndarray) -> np.ndarray:
        return encoded.view(np.uint64) < len(self._hashes)


def _to_byte_planes(values: np.ndarray) -> pa.Array:
    """Serialize values grouped by byte position (byte shuffle), so the high-order bytes compress very well."""
    return pa.array(
        [values.view(np.uint8).reshape(-1, values.itemsize).T.copy().tobytes()],
        pa.binary(),
    )


def _from_byte_planes(scalar: pa.BinaryScalar, dtype: type) -> np.ndarray:
    planes = np.frombuffer(scalar.as_buffer(), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.stack(planes, axis=1).view(dtype).ravel()
