"""An interpretable quality classifier whose predictions come from small lookup tables.

Tasks extract language-agnostic features from full texts. An additive model with pairwise interactions is
fitted to the features of a labelled sample, and scores the corpus in one pass without a shuffle.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsmith.llm.additive_model import AdditiveModel, fit_additive_model
from shelfsmith.llm.arrays import (
    count_unique_rows,
    from_binary,
    from_list_array,
    lengths_to_offsets,
    parent_indices,
    row_sums,
    to_list_array,
)
from shelfsmith.llm.examples import sample_labelled_docs
from shelfsmith.llm.tasks import MB, map_text
from shelfsmith.llm.words import split_words

# Dropping a good document costs more than keeping a poor one, so the threshold is below 0.5.
THRESHOLD = 0.3
# Bytes not listed in any class count as symbols.
_BYTE_CLASSES = {
    "symbols": b"",
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": string.whitespace.encode(),
    "punctuation": b".,:;'\"()-",
    "exclamations": b"!?",
    "non_ascii": bytes(range(128, 256)),
}
_BYTE_TO_CLASS = np.array(
    [
        sum(n for n, members in enumerate(_BYTE_CLASSES.values()) if byte in members)
        for byte in range(256)
    ],
    np.uint8,
)
_WORD_FEATURES = tuple(
    "words word_length short_words distinct_words top_repeats stutter fresh_pairs".split()
)
_LINE_FEATURES = ("line_length", "repeated_lines", "finished_lines")
FEATURES = (*_BYTE_CLASSES, *_WORD_FEATURES, *_LINE_FEATURES)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 256 * MB,
    num_interactions: int = 6,
    num_rounds: int = 80,
    learning_rate: float = 0.05,
) -> AdditiveModel:
    """Fit the classifier on a sample of the documents in ``labels`` (``doc_id``, and ``label`` 1 for good).

    The sample is capped at ``max_rows`` texts and ``max_bytes``, and only its features are collected. Model
    terms refer to features by their index in ``FEATURES``. With no training examples, every text scores 0.5.
    See ``sample_labelled_docs`` for label edge cases and very long texts. Other columns are ignored.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            text_features(texts).ravel(), np.full(len(texts), len(FEATURES))
        )

    features_df = sample_labelled_docs(docs, labels, max_rows, max_bytes).select(
        "label",
        F.xxhash64("text").alias("order"),
        map_text(extract_features, "array<double>").alias("features"),
    )
    sample = features_df.toArrow().sort_by(
        [("order", "ascending"), ("label", "ascending")]
    )
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURES))
    return fit_additive_model(
        features,
        sample["label"].to_numpy(),
        num_interactions,
        num_rounds,
        learning_rate,
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add or replace the ``score`` column with the probability that each text is of good quality.

    The score depends only on the text, so duplicate rows get the same score and other columns may be null.
    Null text is treated as empty, with all features 0. Long texts are not truncated and must fit in task
    memory. Empty input returns no rows.
    """
    return docs.withColumn("score", _score_column(model))


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose ``score_quality`` score is at least ``threshold``, leaving all columns unchanged."""
    return docs.filter(_score_column(model) >= threshold)


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. All are ratios except the word count and the two mean lengths."""
    return np.column_stack(
        [_byte_class_fractions(texts), *_word_features(texts), *_line_features(texts)]
    )


def _score_column(model: AdditiveModel) -> Column:
    return map_text(
        lambda texts: pa.array(model.probabilities(text_features(texts))), "double"
    )


def _byte_class_fractions(texts: pa.Array) -> np.ndarray:
    data, sizes = from_binary(texts)
    flat_idx = (
        np.repeat(np.arange(len(texts)) * len(_BYTE_CLASSES), sizes)
        + _BYTE_TO_CLASS[data]
    )
    counts = np.bincount(flat_idx, minlength=len(texts) * len(_BYTE_CLASSES)).reshape(
        -1, len(_BYTE_CLASSES)
    )
    return counts / np.maximum(sizes, 1)[:, None]


def _word_features(texts: pa.Array) -> list[np.ndarray]:
    words, word_counts = split_words(texts)
    sizes = pc.binary_length(words).to_numpy()
    word_ids = words.dictionary_encode().indices.to_numpy()
    text_idx = parent_indices(word_counts)
    word_text_idx, _, word_freqs = count_unique_rows(text_idx, word_ids)
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, word_text_idx, word_freqs - 1)
    same_text = text_idx[1:] == text_idx[:-1]
    bigrams = text_idx[1:][same_text], word_ids[:-1][same_text], word_ids[1:][same_text]
    bigram_text_idx, first, second, bigram_freqs = count_unique_rows(*bigrams)
    totals = [
        row_sums(sizes, word_counts),
        row_sums((sizes > 1) & (sizes <= 3), word_counts),
        np.bincount(word_text_idx, minlength=len(texts)),
        max_repeats,
        np.bincount(bigram_text_idx, bigram_freqs * (first == second), len(texts)),
        np.bincount(bigram_text_idx, minlength=len(texts)) + (word_counts > 0),
    ]
    return [word_counts, *(total / np.maximum(word_counts, 1) for total in totals)]


def _line_features(texts: pa.Array) -> list[np.ndarray]:
    all_lines, all_line_counts = from_list_array(pc.split_pattern(texts, "\n"))
    all_lines = pc.ascii_trim_whitespace(all_lines)
    non_empty = pc.binary_length(all_lines).to_numpy() > 0
    lines = all_lines.filter(non_empty)
    line_counts = row_sums(non_empty, all_line_counts)
    data, sizes = from_binary(lines)
    line_text_idx, _, line_freqs = count_unique_rows(
        parent_indices(line_counts), lines.dictionary_encode().indices.to_numpy()
    )
    totals = [
        row_sums(sizes, line_counts),
        np.bincount(line_text_idx, line_freqs - 1, len(texts)),
        row_sums(
            np.isin(data[lengths_to_offsets(sizes)[1:] - 1], list(b'.!?"')), line_counts
        ),
    ]
    return [total / np.maximum(line_counts, 1) for total in totals]
