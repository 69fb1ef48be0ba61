import random

import numpy as np
import pyarrow as pa
import pytest

from shelfsmith.llm import queries, toxicity
from shelfsmith.llm.examples import sample_labelled_docs
from shelfsmith.llm.kneser_ney import byte_grams
from shelfsmith.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from shelfsmith.llm.words import term_tokens
from tests.llm.plain_kneser_ney import ReferenceModels
from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_corpus,
    documents,
    create_labels_df,
    reference_terms,
    generate_text,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows

# Harmless synthetic placeholders for insults: one stem with several suffixes, and a bigram of common words.
TOXIC_TERMS = ["zorgish", "zorged", "zorgy", "zorgen", "go away"]


def generate_text_with_terms(rng, num_words, terms):
    parts = generate_text(rng, num_words).split(" ")
    for term in terms:
        parts.insert(rng.randrange(len(parts) + 1), term)
    return " ".join(parts)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        generate_text_with_terms(
            rng,
            150,
            (
                [*rng.choices(TOXIC_TERMS, k=4), "go away"]
                if n % 5 == 0
                else ["go", "away"] * (n % 3 * 2)
            ),
        )
        for n in range(600)
    ]
    return fit_toxicity(
        documents(spark, enumerate(texts)),
        create_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(600)]),
    )


def score_texts(spark, model, *texts):
    return [
        score
        for _, score in collect_sorted_rows(
            score_toxicity(documents(spark, enumerate(texts)), model), "doc_id", "score"
        )
    ]


def test_score_reflects_density_of_toxic_stems_and_phrases(spark, model):
    rng = random.Random(2)
    unseen_suffixes, phrase, non_adjacent_words, single_mention, clean = score_texts(
        spark,
        model,
        generate_text_with_terms(rng, 100, ["ZORGLING!", "“zorgs”", "zorgful,"]),
        generate_text_with_terms(rng, 100, ["Go away"] * 4),
        generate_text_with_terms(rng, 100, ["away", "go"]),
        generate_text_with_terms(rng, 5000, ["zorgish"]),
        generate_text(rng, 100),
    )
    assert (
        min(unseen_suffixes, phrase)
        > 0.5
        > max(non_adjacent_words, single_mention, clean)
    )


def generate_distinct_examples(count):
    """Generate labelled texts with no near-duplicates. Each text contains a unique word."""
    rng = random.Random(5)
    texts = [
        generate_text_with_terms(
            rng,
            60,
            [
                f"{rng.getrandbits(48):x}",
                *(rng.choices(TOXIC_TERMS, k=5) if n % 4 == 0 else []),
            ],
        )
        for n in range(count)
    ]
    min_hashes = toxicity._min_trigram_hashes(pa.array(texts)).to_pylist()
    return list(
        {
            min_hash: (texts[n], int(n % 4 == 0))
            for n, min_hash in enumerate(min_hashes)
        }.values()
    )


def fit_model(spark, examples, **limits):
    texts, labels = zip(*examples)
    return fit_toxicity(
        documents(spark, enumerate(texts)),
        create_labels_df(spark, enumerate(labels)),
        **limits,
    )


def test_log_likelihoods_match_reference_models(spark):
    examples = generate_distinct_examples(160)
    fitted = fit_model(spark, examples)
    reference = ReferenceModels(examples)
    assert len(fitted.models.shared_grams.expressions) == len(reference.gram_counts)
    assert (
        list(reference.gram_counts.values()).count(1) > len(reference.gram_counts) / 3
    )
    assert (
        reference.own_pairs[1]["go"]["away"]
        and reference.own_grams[1][b"zor"][ord("g")]
    )

    texts = [
        None,
        "Go away, ZORGLING!",
        "unheard of",
        EDGE_CASE_ROWS[8][1],
        *(text for text, _ in examples[:8]),
    ]
    actual = score_toxicity(documents(spark, enumerate(texts)), fitted)
    expected = [
        (n, *(reference.log_likelihood(text, label) for label in (0, 1)))
        for n, text in enumerate(texts)
    ]
    assert_same_rows(
        actual.select("doc_id", "ordinary_log_likelihood", "toxic_log_likelihood"),
        expected,
    )


def test_model_size_limit_drops_whole_examples_not_individual_ngrams(spark):
    examples = generate_distinct_examples(160)
    ngrams = set(
        fit_model(spark, examples, max_expressions=2000).models.shared_grams.expressions
    )
    ngrams_by_doc = [
        set(byte_grams(pa.array([*reference_terms(text), ""]))[0])
        for text, _ in examples
    ]
    assert 500 < len(ngrams) <= 2000 and ngrams == set().union(
        *(doc_ngrams for doc_ngrams in ngrams_by_doc if doc_ngrams <= ngrams)
    )


def test_score_equal_to_threshold_is_toxic(spark, model):
    docs = documents(spark, EDGE_CASE_ROWS[:4])
    constant_model = model._replace(slope=0.0, intercept=0.0)
    predictions_df = queries._select_predictions(
        score_toxicity(docs, constant_model), toxicity.THRESHOLD
    )
    assert (
        collect_sorted_rows(predictions_df, "score", "predicted") == [(0.5, 1)] * 4
        and drop_toxic(docs, constant_model).isEmpty()
    )


def test_every_bigram_passing_g_test_contributes_to_its_class(spark, monkeypatch):
    # Both classes contain "thank" and "you", but only non-toxic texts use them as a bigram.
    rng = random.Random(4)
    texts = [
        generate_text_with_terms(
            rng, 100, ["thank zorgy", "zorged you"] if n % 4 == 0 else ["thank you"]
        )
        for n in range(400)
    ]
    docs = documents(spark, enumerate(texts))
    labels_df = create_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(400)])
    fitted = fit_toxicity(docs, labels_df)
    adjacent_score, non_adjacent_score = score_texts(
        spark, fitted, "ka thank you lo mi", "ka thank lo you mi"
    )
    assert adjacent_score < non_adjacent_score / 2

    tokens = term_tokens(pa.array(texts)).with_ends()
    term_hashes = tokens.hashes[tokens.codes]
    monkeypatch.setattr(
        toxicity, "_candidate_pairs", lambda *_: (np.roll(term_hashes, 1), term_hashes)
    )
    assert set(fitted.models.pairs.expressions) == set(
        fit_toxicity(docs, labels_df).models.pairs.expressions
    )


def test_byte_probabilities_sum_to_one_per_class_and_context(model):
    ngrams, _ = byte_grams(pa.array(["zorgish", "kalomineru", "unseen", ""]))
    for context in ngrams >> 8:
        probabilities = model.models.byte_probabilities(context << 8 | np.arange(256))
        assert probabilities.sum(axis=0) == pytest.approx([1, 1])


def test_both_classes_back_off_to_shared_counts_for_unseen_ngrams(model):
    non_toxic_probs, toxic_probs = model.models.byte_probabilities(
        byte_grams(pa.array(["quixotic"]))[0][1:]
    ).T
    assert non_toxic_probs == pytest.approx(toxic_probs)


def test_edge_case_rows_are_scored_and_pass_filter_unchanged(spark, model):
    docs = documents(spark, EDGE_CASE_ROWS)
    scored = score_toxicity(docs, model).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.5 for row in scored
    )
    scores_by_id = {row.doc_id: row.score for row in scored}
    assert scores_by_id[1] == scores_by_id[2] and scores_by_id[4] == scores_by_id[5]
    assert_same_rows(
        drop_toxic(docs.union(documents(spark, [(9, "zorgy zorged")])), model), docs
    )
    assert score_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "rows, given, score",
    [
        ([], [(1, 1)], 0),
        (EDGE_CASE_ROWS, [], 0),
        (EDGE_CASE_ROWS, [(4, 0), (5, None), (None, 1)], 0),
        (EDGE_CASE_ROWS, [(1, 1)], 1),
    ],
)
def test_class_without_training_examples_is_never_predicted(spark, rows, given, score):
    model = fit_toxicity(documents(spark, rows), create_labels_df(spark, given))
    assert score_texts(spark, model, "", "any text") == [score] * 2


def test_sampling_respects_limits_and_keeps_only_unambiguous_labels(spark):
    rows = generate_corpus(3, 200)
    docs = documents(spark, rows * 2)
    labels = [(doc_id, doc_id % 2) for doc_id, _ in rows]
    noisy_labels_df = create_labels_df(
        spark, [*labels, *labels, (100, 1), (101, None), (102, 7), (999, 1)]
    )
    assert_same_rows(
        sample_labelled_docs(docs, noisy_labels_df, 1000, 10**6),
        [(text, n % 2) for n, text in rows[1:]],
    )
    assert sample_labelled_docs(docs, noisy_labels_df, 30, 10**6).count() == 30
    byte_limited_rows = collect_sorted_rows(
        sample_labelled_docs(docs, noisy_labels_df, 1000, 20_000)
    )
    assert 19_000 < sum(len(text.encode()) for text, _ in byte_limited_rows) <= 20_000


def test_held_out_set_has_high_recall_and_low_false_positive_rate(spark, data_dir):
    dataset_dir = f"{data_dir}/sf0.1"
    held_out_df = queries.toxicity_scores(spark, dataset_dir).filter("held_out")
    labelled_df = held_out_df.join(
        queries.read_table(spark, dataset_dir, "labels"), "doc_id"
    )
    y_true, y_pred = np.array(collect_sorted_rows(labelled_df, "toxic", "predicted")).T
    assert y_pred[y_true == 1].mean() > 0.9 and y_pred[y_true == 0].mean() < 0.01
