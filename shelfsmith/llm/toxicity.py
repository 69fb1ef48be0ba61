"""Toxicity scoring with class-conditional Kneser-Ney language models.

Spark counts byte n-grams and term bigrams (*expressions*) per class in a labelled sample, then tests which
ones discriminate between the classes. A text's evidence is its per-token log-likelihood ratio of the toxic
model to the ordinary model, so one offensive word has little effect on a long text. A logistic calibration
curve, fitted on held-out examples, converts the evidence to a probability.
"""

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsmith.llm.arrays import (
    combine,
    count_unique_rows,
    logistic,
    lengths_to_offsets,
    parent_indices,
    index_in,
    run_starts,
    concat_ranges,
)
from shelfsmith.llm.examples import sample_labelled_docs
from shelfsmith.llm.kneser_ney import (
    GRAM,
    PAIR,
    TERM,
    ClassModels,
    byte_grams,
    estimate_class_models,
)
from shelfsmith.llm.tasks import MB, chunks, map_text, broadcast_object
from shelfsmith.llm.words import Tokens, term_tokens
from shelfsmith.sources.workspace import materialize, temporarily

THRESHOLD = 0.5
_CLASSES = ("ordinary", "toxic")
_OUTPUT_COLUMNS = (
    "ordinary_log_likelihood",
    "toxic_log_likelihood",
    "evidence",
    "score",
)
_COUNTS_SCHEMA = """kind long, previous long, symbol long, ordinary long, ordinary_density double, toxic long,
    toxic_density double, squared_density double"""
# Smoothing term added when dividing by text length, so that noise does not dominate very short texts.
_LENGTH_PADDING = 50
# One of this many folds is held out for calibration.
_CALIBRATION_FOLDS = 4
# Evidence beyond this many nats per token is scaled logarithmically.
_EVIDENCE_SCALE = 0.01
# Prior on the calibration (slope, intercept). It gives a score of 0.5 when both likelihoods are equal.
_PRIOR_CURVE = np.array([2.0, 0.0])
_PRIOR_WEIGHT = np.array([4.0, 0.25])


class ToxicityModel(NamedTuple):
    """The two language models and the calibration that maps their log-likelihood ratio to a probability."""

    models: ClassModels
    slope: float
    intercept: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 64 * MB,
    max_expressions: int = 4_000_000,
    discount: float = 0.75,
) -> ToxicityModel:
    """Fit a toxicity model on a sample of the labelled documents.

    ``labels`` has columns ``doc_id`` and ``label`` (1 for toxic). The sample is limited to ``max_rows`` whole
    texts and ``max_bytes``, and its byte n-grams are counted with no frequency cutoff. Because the model is
    broadcast, the sample is halved until it yields at most ``max_expressions`` expressions.

    Exact duplicates and most near-duplicates are removed, since their words would otherwise look typical of
    their class. If a class has no examples, every text scores 0, or 1 if all examples are toxic.
    """
    examples = materialize(
        sample_labelled_docs(docs, labels, max_rows, max_bytes)
        .withColumn("family", map_text(_min_trigram_hashes, "long"))
        .groupBy("family", "label")
        .agg(F.min("text").alias("text"))
        .withColumn(
            "aside", F.pmod(F.xxhash64("family"), F.lit(_CALIBRATION_FOLDS)) == 0
        ),
        "distinct_examples",
    )
    calibration = _calibrate(examples, discount, max_expressions)
    models, examples = _fit_models(examples, discount, max_expressions)
    num_ordinary, num_toxic = _class_sizes(examples)
    if not (num_ordinary and num_toxic):
        return ToxicityModel(models, 0.0, math.inf if num_toxic else -math.inf)
    return ToxicityModel(models, *calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` (0 to 1) to every row, along with its ``evidence`` and both log-likelihoods.

    The score depends only on the text, so duplicate rows score the same and other columns may be null. A null
    text is scored as an empty one, using only the end token. Long texts are not truncated and must fit in a
    task's memory. Existing ``score``, ``evidence``, ``ordinary_log_likelihood`` and ``toxic_log_likelihood``
    columns are overwritten. Empty input gives empty output, and no shuffle is needed.
    """
    scored = docs.withColumn("score", _score_struct(docs, model))
    return scored.withColumns({name: F.col("score")[name] for name in _OUTPUT_COLUMNS})


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score strictly below ``threshold``, with all columns unchanged."""
    return docs.filter(_score_struct(docs, model)["score"] < threshold)


def _score_struct(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = broadcast_object(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> pa.Array:
        models, slope, intercept = broadcast_model.value
        log_likelihoods, lengths = models.log_likelihoods(texts)
        ordinary, toxic = log_likelihoods.T
        evidence = (toxic - ordinary) / (lengths + _LENGTH_PADDING)
        score = logistic(slope * _compress_evidence(evidence) + intercept)
        return pa.StructArray.from_arrays(
            [ordinary, toxic, evidence, score], _OUTPUT_COLUMNS
        )

    return map_text(
        score_batch, ", ".join(f"{name} double" for name in _OUTPUT_COLUMNS), 8 * MB
    )


def _min_trigram_hashes(texts: pa.Array) -> pa.Array:
    """Return the MinHash of each text's term trigrams. Near-duplicates usually share the same value."""
    tokens = term_tokens(texts).with_ends()
    hashes = tokens.hashes[tokens.codes]
    lag2_hashes = np.where(concat_ranges(0, tokens.counts) > 0, np.roll(hashes, 2), 0)
    trigrams = combine(combine(hashes, np.roll(hashes, 1)), lag2_hashes)
    return pa.array(
        np.minimum.reduceat(trigrams, lengths_to_offsets(tokens.counts)[:-1])
    )


def _class_sizes(examples: DataFrame) -> tuple[int, int]:
    return tuple(
        examples.agg(*(F.count_if(F.col("label") == label) for label in (0, 1))).first()
    )


def _calibrate(
    examples: DataFrame, discount: float, max_expressions: int
) -> tuple[float, float]:
    """Fit the calibration curve on the held-out examples, using models trained on the rest."""
    models, _ = _fit_models(examples.filter("NOT aside"), discount, max_expressions)
    scored = score_toxicity(
        examples.filter("aside"), ToxicityModel(models, *_PRIOR_CURVE)
    )
    return _fit_logistic_curve(
        *map(np.asarray, scored.select("evidence", "label").toArrow().columns)
    )


def _fit_models(
    examples: DataFrame, discount: float, max_expressions: int
) -> tuple[ClassModels, DataFrame]:
    """Return the class models and their training examples, downsampled to stay within ``max_expressions``."""
    for attempt in itertools.count():
        class_sizes = _class_sizes(examples)
        # Correct for multiple testing: a larger sample has more expressions that could pass by chance.
        g_threshold = 1.5 * math.log(max(sum(class_sizes), 2))
        with temporarily(
            _expression_counts(examples, class_sizes, g_threshold), "expressions"
        ) as counts:
            if counts.count() <= max(max_expressions, 0):
                is_gram = F.col("kind") == GRAM
                grams = (
                    counts.filter(is_gram)
                    .drop("kind", "previous")
                    .toArrow()
                    .sort_by("symbol")
                )
                return (
                    estimate_class_models(
                        grams, counts.filter(~is_gram).toArrow(), discount, g_threshold
                    ),
                    examples,
                )
        examples = examples.filter(F.xxhash64(F.lit(attempt), "family") < 0)


def _expression_counts(
    examples: DataFrame, class_sizes: tuple[int, int], g_threshold: float
) -> DataFrame:
    """Count per-class occurrences of all byte n-grams, significant bigrams and terms that start bigrams."""
    candidates = broadcast_object(
        examples.sparkSession, _candidate_pairs(examples, class_sizes, g_threshold)
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, MB):
            yield from _count_expressions(chunk, *candidates.value)

    partial_counts = examples.select("text", "label").mapInArrow(
        count_partition, _COUNTS_SCHEMA
    )
    key_cols = partial_counts.columns[:3]
    measure_cols = partial_counts.columns[3:]
    return (
        partial_counts.groupBy(key_cols)
        .agg(*(F.sum(name).alias(name) for name in measure_cols))
        .select(
            *key_cols,
            *_CLASSES,
            (_g_statistic(class_sizes) > g_threshold).alias("distinctive"),
        )
        .filter((F.col("kind") != PAIR) | F.col("distinctive"))
    )


def _candidate_pairs(
    examples: DataFrame, class_sizes: tuple[int, int], g_threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the term hashes of bigrams whose document frequency in either class could pass the G-test."""
    if not all(class_sizes):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    min_freqs = [
        _min_document_frequency(size / sum(class_sizes), g_threshold)
        for size in class_sizes
    ]
    # Each chunk prunes its rarest bigrams, so lower the global cutoff by the maximum total undercount.
    max_errors = [min_freq // 3 for min_freq in min_freqs]

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            labels = chunk["label"].to_numpy()
            for label in np.unique(labels).tolist():
                tokens = term_tokens(chunk["text"].filter(labels == label)).with_ends()
                *codes, doc_freqs = count_unique_rows(*_pair_counts(tokens)[:2])
                is_frequent = doc_freqs * class_sizes[label] > max_errors[label] * len(
                    tokens.counts
                )
                terms = (tokens.hashes[code[is_frequent]] for code in codes)
                columns = [
                    *terms,
                    np.full(is_frequent.sum(), label),
                    doc_freqs[is_frequent],
                ]
                yield pa.record_batch(columns, ["previous", "symbol", "label", "texts"])

    pairs = examples.select("text", "label")
    pairs = pairs.mapInArrow(
        count_bigrams, "previous long, symbol long, label long, texts long"
    )
    pair_freqs = pairs.groupBy("previous", "symbol", "label").agg(
        F.sum("texts").alias("texts")
    )
    cutoff = F.when(F.col("label") == 0, min_freqs[0] - max_errors[0]).otherwise(
        min_freqs[1] - max_errors[1]
    )
    candidates = (
        pair_freqs.filter(F.col("texts") >= cutoff)
        .select("previous", "symbol")
        .toArrow()
    )
    return candidates["previous"].to_numpy(), candidates["symbol"].to_numpy()


def _min_document_frequency(class_share: float, g_threshold: float) -> float:
    """Return the minimum document frequency at which an expression can be significant for a class.

    If n texts of the class account for a fraction p of the expression's density, its effective sample size is
    at most n / p**2, and each effective text contributes at most p ln(p / ``class_share``) to the
    log-likelihood ratio. The product is maximized at p = e * ``class_share``.
    """
    fraction = min(math.e * class_share, 1)
    return g_threshold * fraction / (2 * math.log(fraction / class_share))


def _pair_counts(tokens: Tokens) -> tuple[np.ndarray, ...]:
    return count_unique_rows(
        np.roll(tokens.codes, 1), tokens.codes, parent_indices(tokens.counts)
    )


def _count_expressions(
    chunk: pa.RecordBatch, first_terms: np.ndarray, second_terms: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield per-class counts and density sums for the given bigrams, their first terms and all byte n-grams.

    An expression's density in a text is the fraction of the text's distinct terms that contain it, so
    repetition cannot inflate it.
    """
    tokens = term_tokens(chunk["text"]).with_ends()
    labels = chunk["label"].to_numpy()
    term, text, counts = count_unique_rows(tokens.codes, parent_indices(tokens.counts))
    weights = 1 / (np.bincount(text) + _LENGTH_PADDING)
    terms = _aggregate_expression_counts(
        TERM,
        np.zeros_like(term),
        tokens.hashes[term],
        labels[text],
        counts,
        weights[text],
    )
    yield terms.filter(index_in(terms["symbol"], first_terms) >= 0)

    *codes, pair_text, pair_counts = _pair_counts(tokens)
    pairs = _aggregate_expression_counts(
        PAIR, *tokens.hashes[codes], labels[pair_text], pair_counts, weights[pair_text]
    )
    hashes = combine(pairs["previous"].to_numpy(), pairs["symbol"].to_numpy())
    yield pairs.filter(index_in(hashes, combine(first_terms, second_terms)) >= 0)

    grams, lengths = byte_grams(tokens.spellings)
    grams, gram = np.unique(grams, return_inverse=True)
    gram = gram[concat_ranges(lengths_to_offsets(lengths)[term], lengths[term])]
    composite_keys, inverse = np.unique(
        gram * len(chunk) + text.repeat(lengths[term]), return_inverse=True
    )
    gram, text = np.divmod(composite_keys, len(chunk))
    counts = np.bincount(inverse, counts.repeat(lengths[term])).astype(np.int64)
    density = np.bincount(inverse) * weights[text]
    yield _aggregate_expression_counts(
        GRAM, np.zeros_like(gram), grams[gram], labels[text], counts, density
    )


def _aggregate_expression_counts(
    kind: int,
    previous: np.ndarray,
    symbols: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    density: np.ndarray,
) -> pa.RecordBatch:
    """Aggregate per-text counts and densities by expression. The input must be sorted by expression."""
    starts = run_starts(previous, symbols)
    columns = {
        "kind": np.full(len(starts), kind),
        "previous": previous[starts],
        "symbol": symbols[starts],
    }
    for label, name in enumerate(_CLASSES):
        columns[name] = np.add.reduceat(counts * (labels == label), starts)
        columns[f"{name}_density"] = np.add.reduceat(
            density * (labels == label), starts
        )
    return pa.record_batch(
        {**columns, "squared_density": np.add.reduceat(np.square(density), starts)}
    )


def _g_statistic(class_sizes: tuple[int, int]) -> Column:
    """Return the G-test statistic for the null hypothesis that an expression is equally dense in both classes.

    Word occurrences are bursty, so the unit of observation is the text: densities are scaled to effective
    text counts.
    """
    densities = [F.col(f"{name}_density") for name in _CLASSES]
    total = sum(densities)
    log_likelihood_ratio = sum(
        F.when(
            density > 0,
            density * F.ln(density * sum(class_sizes) / (total * max(size, 1))),
        ).otherwise(0)
        for density, size in zip(densities, class_sizes)
    )
    return 2 * log_likelihood_ratio * total / F.col("squared_density")


def _compress_evidence(evidence: np.ndarray) -> np.ndarray:
    return np.arcsinh(evidence / _EVIDENCE_SCALE)


def _fit_logistic_curve(
    evidence: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Return the MAP slope and intercept of a logistic curve, using Newton's method with backtracking."""
    features = np.column_stack([_compress_evidence(evidence), np.ones(len(labels))])

    def loss(coefs: np.ndarray) -> float:
        log_loss = np.logaddexp(0, (1 - 2 * labels) * (features @ coefs)).sum()
        return log_loss + _PRIOR_WEIGHT @ np.square(coefs - _PRIOR_CURVE) / 2

    coefs, step = _PRIOR_CURVE, np.ones(2)
    while np.abs(step).max() > 1e-7:
        predicted = logistic(features @ coefs)
        gradient = features.T @ (predicted - labels) + _PRIOR_WEIGHT * (
            coefs - _PRIOR_CURVE
        )
        hessian = (features.T * (predicted * (1 - predicted))) @ features + np.diag(
            _PRIOR_WEIGHT
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs = coefs - step
    return max(float(coefs[0]), 0.0), float(coefs[1])
