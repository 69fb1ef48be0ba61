import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfsmith.llm import growth, queries
from shelfsmith.llm.language_model import fit_and_score, fit_language_model, score_texts
from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_corpus,
    documents,
    reference_words,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows

END, DISCOUNT = b"", 0.75


class ReferenceSuffixTree:
    """Naive suffix tree implementation that stores every context explicitly."""

    def __init__(self, texts, depth, min_count, min_divergence):
        self.depth = depth
        self.following = defaultdict(Counter)
        for context, token in (event for text in texts for event in self.events(text)):
            for start in range(len(context) + 1):
                self.following[context[start:]][token] += 1
        self.totals = Counter(
            {context: counts.total() for context, counts in self.following.items()}
        )
        frequent_contexts = [
            context for context, total in self.totals.items() if total >= min_count
        ]
        divergent_contexts = [
            context
            for context in frequent_contexts
            if context and self.divergence(context) >= min_divergence
        ]
        self.states = {()} | {
            context[start:]
            for context in divergent_contexts
            for start in range(len(context))
        }

    def events(self, text):
        tokens = [END, *reference_words(text), END]
        return [
            (tuple(tokens[max(0, position - self.depth) : position]), tokens[position])
            for position in range(1, len(tokens))
        ]

    def probability(self, context, token, held_out_count=0):
        backoff_prob = (
            self.probability(context[1:], token, held_out_count)
            if context
            else 1 / (len(self.following[()]) + 1)
        )
        count = self.following[context][token] - held_out_count
        total = self.totals[context] - held_out_count
        num_distinct = len(self.following[context]) - (held_out_count and not count)
        return (
            (max(count - DISCOUNT, 0) + DISCOUNT * num_distinct * backoff_prob) / total
            if total
            else backoff_prob
        )

    def divergence(self, context):
        gains = (
            count
            * math.log(
                self.probability(context, token, 1)
                / self.probability(context[1:], token, 1)
            )
            for token, count in self.following[context].items()
        )
        return sum(gains) / self.totals[context]

    def scores(self, rows):
        doc_totals = defaultdict(lambda: [0, 0, 0.0, 0.0])
        unigram_counts = self.following[()]
        for doc_id, text in rows:
            for context, token in self.events(text) if doc_id is not None else ():
                state = next(
                    context[start:]
                    for start in range(len(context) + 1)
                    if context[start:] in self.states
                )
                laplace_prob = (unigram_counts[token] + 1) / (
                    self.totals[()] + len(unigram_counts) + 1
                )
                terms = (
                    1,
                    token in unigram_counts,
                    math.log10(laplace_prob),
                    math.log10(self.probability(state, token)),
                )
                doc_totals[doc_id] = [
                    total + term for total, term in zip(doc_totals[doc_id], terms)
                ]
        return [(doc_id, *values) for doc_id, values in doc_totals.items()]


@pytest.mark.parametrize("min_count, part_tokens", [(2, 10**6), (2, 1000), (51, 1000)])
def test_scores_match_reference_regardless_of_partitioning(
    spark, min_count, part_tokens
):
    repetitive_rows = [
        (500 + n, "la " * (n % 40) + "the red fox ran and the blue fox hid")
        for n in range(400)
    ]
    train_rows = [*EDGE_CASE_ROWS, *generate_corpus(1, 150), *repetitive_rows]
    test_rows = [(50, "the blue fox ran far"), *generate_corpus(2, 30)]
    model = fit_language_model(
        documents(spark, train_rows), 3, min_count, 0.02, DISCOUNT, part_tokens
    )
    reference = ReferenceSuffixTree(
        [text for _, text in train_rows], 3, min_count, 0.02
    )
    assert model.states_by_depth() == Counter(map(len, reference.states))
    rows = [*EDGE_CASE_ROWS, *test_rows, *repetitive_rows]
    assert_same_rows(score_texts(documents(spark, rows), model), reference.scores(rows))


@pytest.mark.parametrize(
    "max_depth, min_count, part_tokens", [(4, 2, 10**6), (3, 51, 600), (0, 2, 5000)]
)
def test_fit_and_score_matches_reference(spark, max_depth, min_count, part_tokens):
    rng = random.Random(5)
    # These contexts are frequent but do not predict the next token, so the tree's top levels must be pruned.
    iid_rows = [(1000 + n, " ".join(rng.choices("abc", k=200))) for n in range(60)]
    rows = [
        *EDGE_CASE_ROWS,
        *generate_corpus(1, 100),
        *iid_rows,
        *[(9, "one of many copies")] * 700,
    ]
    is_train = F.coalesce(F.col("doc_id") % 5 != 0, F.lit(True))
    scores_df = fit_and_score(
        documents(spark, rows), is_train, max_depth, min_count, part_tokens=part_tokens
    )
    train_texts = [text for doc_id, text in rows if doc_id is None or doc_id % 5]
    reference = ReferenceSuffixTree(train_texts, max_depth, min_count, 0.02)
    assert_same_rows(
        scores_df, [(*row, reference.totals[()]) for row in reference.scores(rows)]
    )


@pytest.mark.parametrize("first_id", [0, 5000, -77])
def test_long_repetitive_texts_do_not_skew_partitions(spark, monkeypatch, first_id):
    rng = random.Random(first_id)
    partition_sizes = []
    original_deal = growth.SuffixTreeBuilder.deal

    def record_partition_sizes(self, batch):
        routed_df = original_deal(self, batch)
        partition_sizes.extend(
            routed_df.groupBy("route")
            .agg(F.sum(F.length("heads")) / self.trunk.width)
            .collect()
        )
        return routed_df

    monkeypatch.setattr(growth.SuffixTreeBuilder, "deal", record_partition_sizes)
    repetitive_texts = [
        "la " * 50_000,
        "hip hop " * 25_000,
        " ".join(f"oh my {rng.random()}" for _ in range(9000)),
    ]
    rows = [
        *generate_corpus(1, 300),
        *((first_id + n, repetitive_texts[n % 3]) for n in range(10)),
    ]
    rng.shuffle(rows)
    fit_and_score(documents(spark, rows), F.lit(True), part_tokens=20_000)
    assert max(size for _, size in partition_sizes) <= 1.5 * 20_000


def test_raises_when_top_levels_are_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(growth, "_MOST_STATES", 5)
    with pytest.raises(ValueError, match="raise part_tokens"):
        fit_language_model(documents(spark, generate_corpus(1, 100)), part_tokens=100)


def test_retains_only_predictive_contexts(spark):
    rng = random.Random(3)
    iid_rows = [(n, " ".join(rng.choices("abcde", k=300))) for n in range(100)]
    assert fit_language_model(documents(spark, iid_rows), 2, 301).states_by_depth() == {
        0: 1
    }

    # The word after "x" is determined by the word before it, so predicting it requires a two-token context.
    dependent_rows = [
        (n, " ".join(f"{word} x {word}{word}" for word in rng.choices("ab", k=50)))
        for n in range(100)
    ]
    model = fit_language_model(documents(spark, dependent_rows), 4, 151)
    (likely_row,), (unlikely_row,) = (
        collect_sorted_rows(score_texts(documents(spark, [(1, text)]), model), "score")
        for text in ("a x aa", "a x bb")
    )
    assert max(model.states_by_depth()) == 2 and likely_row[0] > unlikely_row[0] + 3


def test_retains_rare_context_regardless_of_corpus_size(spark):
    rare_rows = [(1, "red x apple"), (2, "blue x sky")]
    train_rows = [*rare_rows * 2, *((n, "la di " * 1500) for n in range(10, 110))]
    model = fit_language_model(documents(spark, train_rows))
    rows = [*rare_rows, (3, "red x sky"), (4, "la di la di x")]
    reference = ReferenceSuffixTree([text for _, text in train_rows], 4, 2, 0.02)
    assert (b"red", b"x") in reference.states
    assert_same_rows(score_texts(documents(spark, rows), model), reference.scores(rows))


def test_scores_corpus_much_larger_than_training_set(spark):
    train_rows = [
        *generate_corpus(1, 20),
        (1, "the red fox ran"),
        (2, "the red fox ran"),
    ]
    model = fit_language_model(documents(spark, train_rows), part_tokens=1000)
    rows = [(n, "the red fox ran " * 10) for n in range(500)]
    reference = ReferenceSuffixTree([text for _, text in train_rows], 4, 2, 0.02)
    assert_same_rows(score_texts(documents(spark, rows), model), reference.scores(rows))


def test_empty_tables(spark):
    model = fit_language_model(documents(spark, []))
    assert_same_rows(
        score_texts(documents(spark, [(1, "two words")]), model), [(1, 3, 0, 0.0, 0.0)]
    )
    model = fit_language_model(documents(spark, EDGE_CASE_ROWS[:5]))
    assert score_texts(documents(spark, []), model).collect() == []
    assert fit_and_score(documents(spark, []), F.lit(True)).collect() == []


def test_suffix_tree_outperforms_unigram_model_on_held_out_documents(
    spark, sample_dir, sample_rows
):
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in sample_rows
    }
    unigram_model = ReferenceSuffixTree(
        [text for doc_id, text in sample_rows if not is_held_out[doc_id]], 0, 1, 0
    )
    actual = queries.suffix_tree_scores(spark, sample_dir).toArrow()
    expected = [
        (
            doc_id,
            is_held_out[doc_id],
            num_tokens,
            num_known,
            unigram_model.totals[()],
            base_score,
        )
        for doc_id, num_tokens, num_known, base_score, _ in unigram_model.scores(
            sample_rows
        )
    ]
    assert_same_rows(actual.drop_columns("score"), expected)
    held_out_scores = actual.filter(actual["held_out"])
    assert sum(held_out_scores["score"].to_pylist()) > 0.97 * sum(
        held_out_scores["base_score"].to_pylist()
    )
