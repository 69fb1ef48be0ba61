from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from shelfsmith.llm import queries
from shelfsmith.llm.additive_model import AdditiveModel, fit_additive_model
from shelfsmith.llm.quality import (
    FEATURES,
    drop_low_quality,
    fit_quality,
    score_quality,
    text_features,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_corpus,
    documents,
    create_labels_df,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows


def test_text_features_for_empty_and_short_text():
    empty_features, short_features = (
        dict(zip(FEATURES, row))
        for row in text_features(pa.array(["", "Ab ab ab #1.\n\nxy\nxy"]))
    )
    assert not any(empty_features.values())
    byte_counts = dict(
        symbols=1,
        lower_case=9,
        upper_case=1,
        digits=1,
        spaces=6,
        punctuation=1,
        exclamations=0,
        non_ascii=0,
    )
    word_counts = dict(
        words=36,
        word_length=13,
        short_words=6,
        distinct_words=4,
        top_repeats=1,
        stutter=2,
        fresh_pairs=6,
    )
    line_counts = dict(line_length=16, repeated_lines=1, finished_lines=1)
    feature_groups = [(byte_counts, 19), (word_counts, 6), (line_counts, 3)]
    assert short_features == pytest.approx(
        {
            name: count / total
            for counts, total in feature_groups
            for name, count in counts.items()
        }
    )


def reference_boosting(x_train, y_train, x_test, cycles, learning_rate):
    """Predict probabilities for ``x_test`` by fitting trees on raw rows and applying them sequentially."""
    rows = np.vstack([x_train, x_test])
    is_train = np.arange(len(x_train) + len(x_test)) < len(x_train)
    log_odds = np.full(
        len(rows), np.log((y_train.sum() + 0.5) / (len(y_train) - y_train.sum() + 0.5))
    )

    def get_split_masks(feature, num_bins):
        column = x_train[:, feature]
        levels = np.arange(num_bins) / num_bins
        edges = {
            *np.quantile(column, levels),
            *(column.min() + levels * np.ptp(column)),
        }
        return [
            (rows[:, feature] <= edge, rows[:, feature] > edge)
            for edge in sorted(edges)
        ]

    def compute_newton_step(leaf):
        predicted = 1 / (1 + np.exp(-log_odds[leaf & is_train]))
        residual_sum = (y_train[leaf[is_train]] - predicted).sum()
        return residual_sum / ((predicted * (1 - predicted)).sum() + 1), residual_sum

    def compute_gain(leaves):
        return sum(np.prod(compute_newton_step(leaf)) for leaf in leaves)

    def build_tree(node, splits, depth):
        if not depth or not splits:
            return [node]
        gains = [compute_gain([node & left, node & right]) for left, right in splits]
        best_indices = [i for i, gain in enumerate(gains) if gain == max(gains)]
        (left, right), split_index = (
            splits[best_indices[len(best_indices) // 2]],
            best_indices[len(best_indices) // 2],
        )
        return build_tree(node & left, splits[:split_index], depth - 1) + build_tree(
            node & right, splits[split_index + 1 :], depth - 1
        )

    def find_best_quadrants(pair):
        candidates = product(
            *(
                [*get_split_masks(feature, 12), (is_train | ~is_train,)]
                for feature in pair
            )
        )
        return max(
            (
                [first & second for first, second in product(*candidate)]
                for candidate in candidates
            ),
            key=compute_gain,
        )

    def boost(leaves):
        log_odds[:] += sum(
            learning_rate * compute_newton_step(leaf)[0] * leaf for leaf in leaves
        )

    for feature in [*range(x_train.shape[1])] * cycles:
        boost(build_tree(is_train | ~is_train, get_split_masks(feature, 128), 2))
    best_pair = max(
        combinations(range(x_train.shape[1]), 2),
        key=lambda pair: compute_gain(find_best_quadrants(pair)),
    )
    for _ in range(cycles):
        boost(find_best_quadrants(best_pair))
    return 1 / (1 + np.exp(-log_odds[~is_train]))


def test_additive_model_matches_reference_boosting():
    rng = np.random.default_rng(3)
    x_train = rng.random((300, 3))
    x_test = rng.random((100, 3)) * 1.2 - 0.1
    y_train = (
        rng.random(300)
        < x_train[:, 0] * ((x_train[:, 1] > 0.5) ^ (x_train[:, 2] > 0.4))
    ).astype(int)
    model = fit_additive_model(x_train, y_train, pairs=1, cycles=3, learning_rate=0.5)
    assert model.probabilities(x_test) == pytest.approx(
        reference_boosting(x_train, y_train, x_test, 3, 0.5)
    )


def test_quality_threshold_is_inclusive(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS[:5])
    constant_model = AdditiveModel(0.0, [])
    predictions_df = queries._select_predictions(
        score_quality(docs_df, constant_model), 0.5
    )
    assert set(collect_sorted_rows(predictions_df, "score", "predicted")) == {(0.5, 1)}
    assert [
        drop_low_quality(docs_df, constant_model, threshold).count()
        for threshold in (0.5, 0.5000001)
    ] == [5, 0]


def test_learning_xor_requires_pairwise_interaction_term():
    features = np.random.default_rng(0).random((4000, 4))
    labels = (features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)

    def fit_and_evaluate(pairs):
        model = fit_additive_model(
            features[:3000],
            labels[:3000].astype(int),
            pairs,
            cycles=60,
            learning_rate=0.1,
        )
        return (
            model,
            ((model.probabilities(features[3000:]) > 0.5) == labels[3000:]).mean(),
        )

    assert fit_and_evaluate(pairs=0)[1] < 0.6
    model, accuracy = fit_and_evaluate(pairs=1)
    assert accuracy > 0.95 and model.terms[-1].features == (1, 3)


def test_drops_corrupted_text_and_preserves_clean_text(spark):
    clean_rows = [row for row in generate_corpus(1, 300) if row[1].count(" ") > 3]
    # Generate synthetic low-quality examples by corrupting texts.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: " ".join(text.split()[:1] * 50),
    ]
    corrupted_rows = [
        (1000 + n, corruptions[n % 3](text + " and so on."))
        for n, (_, text) in enumerate(generate_corpus(2, 90))
    ]
    docs_df = documents(spark, clean_rows + corrupted_rows)
    model = fit_quality(
        docs_df,
        create_labels_df(
            spark,
            [
                (doc_id, int(doc_id < 1000))
                for doc_id, _ in clean_rows[50:] + corrupted_rows[20:]
            ],
        ),
    )
    assert_same_rows(drop_low_quality(docs_df, model), documents(spark, clean_rows))


def test_fits_and_scores_edge_case_rows(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    scored_df = score_quality(
        docs_df,
        fit_quality(
            docs_df,
            create_labels_df(spark, [(1, 0), (3, 0), (5, 1), (6, 1), (7, None)]),
        ),
    )
    scores_by_id = dict(collect_sorted_rows(scored_df, "doc_id", "score"))
    assert scored_df.columns == docs_df.columns and scored_df.count() == len(
        EDGE_CASE_ROWS
    )
    assert (
        0
        <= scores_by_id[1]
        == scores_by_id[2]
        < 0.3
        < scores_by_id[4]
        == scores_by_id[5]
        <= 1
    )


def test_score_defaults_to_one_half_without_training_data(spark):
    model = fit_quality(documents(spark, []), create_labels_df(spark, [(1, 0)]))
    assert set(
        collect_sorted_rows(
            score_quality(documents(spark, EDGE_CASE_ROWS), model), "score"
        )
    ) == {(0.5,)}
    assert drop_low_quality(documents(spark, []), model).count() == 0


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    held_out_df = queries.quality_scores(spark, sample_dir).filter("held_out")
    rows = collect_sorted_rows(
        held_out_df.join(queries.read_table(spark, sample_dir, "labels"), "doc_id"),
        "quality",
        "predicted",
    )
    labels, predictions = np.array(rows).T
    assert (
        predictions[labels == 1].mean() > 0.97 and predictions[labels == 0].mean() < 0.1
    )
