import math
import random
from collections import Counter
from dataclasses import replace
from datetime import timedelta

import pytest

from shelfsmith.operators import choice_model
from shelfsmith.operators.recommendations import (
    TASTE_WEIGHT,
    build_purchase_history,
    recommend_products,
    generate_scored_candidates,
)
from shelfsmith.queries import preferences
from shelfsmith.settings import DEFAULTS, PreferenceRules
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.expected import ExpectedResults
from tests.support.tables import create_df, table

TODAY = preferences.PLANNING_DAY
STORE_SHELF_SCHEMA = "store_id bigint, div_no int, product_type string, season string, season_status string"
TOPS = (41, "Top", "fall", "current")
APPEALS = {1: 4.0, 2: 2.0, 3: 1.0, 4: 0.5}
# Product 4 is the only option in store 1, so it sells the most despite having the lowest appeal.
RANGES = {1: [4], 2: [2, 3, 4], 3: [1, 2, 3]}


def test_recommendations_match_brute_force_scoring(spark):
    rng, k = random.Random(6), 4
    history = {
        (rng.randrange(25), rng.randrange(3), rng.randrange(16)): rng.randrange(1, 90)
        for _ in range(150)
    }
    history |= {(100, 0, product): 400 for product in range(15)} | {(101, 9, 20): 3}
    recency_weights = {
        key: math.floor(1e6 * 0.5 ** (age / 10)) + 1 for key, age in history.items()
    }

    def compute_sales_share(product, stores):
        weighted_sales = {
            key: weight for key, weight in recency_weights.items() if key[1] in stores
        }
        return sum(
            weight for key, weight in weighted_sales.items() if key[2] == product
        ) / sum(weighted_sales.values())

    def get_division(product):
        return [41, 43, 38, 0][product % 4]

    def score_product(product, purchases, stores):
        affinity = sum(
            get_division(key[2]) == get_division(product) != 0 for key in purchases
        ) / len(purchases)
        return compute_sales_share(product, stores) * (
            (1 + TASTE_WEIGHT * affinity) / (1 + TASTE_WEIGHT)
        )

    expected_rows = []
    for member in {key[0] for key in history}:
        purchases = [key for key in history if key[0] == member]
        store_shares = {
            store: count / len(purchases)
            for store, count in Counter(key[1] for key in purchases).items()
        }
        scores = {
            product: max(
                score_product(product, purchases, [store]) * store_shares[store]
                for store in store_shares
            )
            or score_product(product, purchases, range(10)) - 1
            for product in {key[2] for key in history} - {key[2] for key in purchases}
        }
        top_products = sorted(scores, key=lambda product: (-scores[product], product))[
            :k
        ]
        expected_rows += [
            (member, rank, product, scores[product])
            for rank, product in enumerate(top_products, start=1)
        ]

    lines = [
        {
            "member_id": member,
            "store_id": store,
            "product_id": product,
            "tran_date": TODAY - timedelta(age),
        }
        | {"div_no": get_division(product)}
        for (member, store, product), age in history.items()
    ]
    ignored_lines = [
        {"product_id": 99, "tran_date": TODAY},
        {"product_id": None},
        {"member_id": None},
        {"units": 0},
    ]
    actual = recommend_products(
        table(spark, "pos_lines", *lines, *lines[:9], *ignored_lines), TODAY, k
    )
    assert_same_rows(actual, expected_rows)


def test_scores_are_personalized_for_members_of_same_store(spark):
    # Store 2 sells only products 1 and 2, so its members get products 3 and 4 from the chain-wide fallback.
    baskets = {
        (1, 1): [1, 3],
        (2, 1): [2, 4],
        (3, 1): [1],
        (4, 1): [2],
        (5, 2): [1],
        (6, 2): [2],
    }
    lines = [
        {
            "member_id": member,
            "store_id": store,
            "product_id": product,
            "div_no": 41 + product % 2,
        }
        for (member, store), products in baskets.items()
        for product in products
    ]
    actual = recommend_products(table(spark, "pos_lines", *lines), TODAY)
    scores = {
        row[:2]: row[2]
        for row in collect_sorted_rows(actual, "member_id", "product_id", "score")
    }
    assert scores[3, 3] == scores[4, 4] > scores[3, 4] == scores[4, 3] > 0
    assert 0 > scores[5, 3] == scores[6, 4] > scores[5, 4] == scores[6, 3]


def test_doubling_member_history_at_most_doubles_candidates_and_preserves_recommendations(
    spark,
):
    def run_recommender(num_products):
        member_lines = [
            {"product_id": product, "div_no": 41 + product % 2}
            for product in range(num_products)
        ]
        other_lines = [
            {"member_id": 2 + n, "product_id": product}
            for n in range(30)
            for product in (n, 9000 + n)
        ]
        lines = table(spark, "pos_lines", *member_lines, *other_lines)
        recommendations = recommend_products(lines, TODAY).filter("member_id = 1")
        return generate_scored_candidates(
            build_purchase_history(lines, TODAY), 10
        ).count(), collect_sorted_rows(recommendations, "product_id")

    (base_count, base_top_k), (doubled_count, doubled_top_k) = run_recommender(
        1000
    ), run_recommender(2000)
    assert base_count < doubled_count <= 2 * base_count < 6000
    assert base_top_k == doubled_top_k == list(zip(range(9000, 9010)))


def test_recommendations_outperform_bestseller_baseline_on_holdout(spark, data_dir):
    warehouse_dir = f"{data_dir}/sf0.1"
    purchases = collect_sorted_rows(
        ExpectedResults.of_folder(warehouse_dir).sql(
            f"""SELECT DISTINCT member_id, product_id, tran_date < DATE '{TODAY}' FROM pos_lines
                WHERE chain_code = 'S' AND tran_type = 'S' AND units > 0
                  AND member_id IS NOT NULL AND product_id IS NOT NULL"""
        )
    )
    train, holdout = (
        {row[:2] for row in purchases if row[2] == is_train}
        for is_train in (True, False)
    )
    members = {member for member, _ in train}
    bestsellers = [
        product for product, _ in Counter(product for _, product in train).most_common()
    ]
    baseline = set()
    for member in members:
        unseen_pairs = (
            (member, product)
            for product in bestsellers
            if (member, product) not in train
        )
        baseline.update(pair for _, pair in zip(range(10), unseen_pairs))

    recommended = set(
        collect_sorted_rows(
            preferences.recommend_member_products(spark, warehouse_dir),
            "member_id",
            "product_id",
        )
    )
    assert len(recommended) == 10 * len(members) and not recommended & train
    assert len(recommended & holdout) > 2 * len(baseline & holdout)


@pytest.fixture(scope="module")
def simulated(spark):
    """Sample choices from known appeals and fit a model. Only member 0 strongly prefers product 3's style."""
    rng, choices = random.Random(7), []
    for store, products in RANGES.items():
        for _ in range(40):
            for member in range(60):
                weights = [
                    APPEALS[product] * (20 if (member, product) == (0, 3) else 1)
                    for product in products
                ]
                choices.append(
                    (
                        member,
                        store,
                        *TOPS,
                        str(store),
                        rng.choices(products, weights)[0],
                    )
                )
    options = [
        (str(store), p, "Wide" if p == 3 else "Slim")
        for store, products in RANGES.items()
        for p in products
    ]
    shelves = [(store, *TOPS, list(range(40)), str(store)) for store in RANGES]
    data = choice_model.ChoiceData(
        shelves=create_df(
            spark,
            f"{STORE_SHELF_SCHEMA}, fiscal_weeks array<int>, type_tag string",
            shelves,
        ),
        options=create_df(
            spark, "type_tag string, product_id bigint, style string", options
        ),
        choices=create_df(
            spark,
            f"member_id bigint, {STORE_SHELF_SCHEMA}, type_tag string, product_id bigint",
            choices,
        ),
    )
    return data, choice_model.fit_choice_model(data.choices, data.options)


def test_fit_recovers_product_appeals_and_member_preferences(simulated):
    _, model = simulated
    appeals = dict(collect_sorted_rows(model.appeal))
    relative_appeals = {
        product: value / appeals[3] for product, value in appeals.items()
    }
    assert relative_appeals == pytest.approx(APPEALS, rel=0.2)
    assert max(collect_sorted_rows(model.taste), key=lambda row: row[2])[:2] == (
        0,
        "Wide",
    )


def with_rules(**overrides):
    return replace(DEFAULTS, preferences=PreferenceRules(**overrides))


def test_fit_converges_within_tolerance_or_raises(simulated):
    data, model = simulated
    converged_model = choice_model.fit_choice_model(
        data.choices, data.options, with_rules(tolerance=1e-9)
    )
    assert_same_rows(model.appeal, converged_model.appeal, tolerance=0.005)
    assert sum(
        appeal for _, appeal in collect_sorted_rows(converged_model.appeal)
    ) == pytest.approx(len(APPEALS))
    with pytest.raises(RuntimeError, match="still move"):
        choice_model.fit_choice_model(
            data.choices, data.options, with_rules(max_steps=2)
        )


def test_appeals_are_unchanged_when_alternatives_exceed_task_row_limit(simulated):
    data, model = simulated
    assert_same_rows(
        choice_model.fit_choice_model(data.choices, data.options, task_rows=3).appeal,
        model.appeal,
    )


@pytest.mark.parametrize("capture", [1.0, 0.5])
def test_product_swaps_increase_total_demand_only_below_full_capture(
    simulated, capture
):
    data, model = simulated
    demand = choice_model.predict_demand(
        model,
        data,
        choice_model.propose_product_swaps(model, data, week=39),
        with_rules(capture=capture),
    )
    rows_by_store = brute_force.group_by_keys(demand.toArrow().to_pylist(), "store_id")
    changes = {
        store: {row["product_id"]: row["change"] for row in rows}
        for (store,), rows in rows_by_store.items()
    }
    assert changes == {
        1: {4: "dropped", 1: "added"},
        2: {2: "kept", 3: "kept", 4: "dropped", 1: "added"},
        3: {1: "kept", 2: "kept", 3: "kept"},
    }
    for (store,), rows in rows_by_store.items():
        before, after = (
            sum(row[column] for row in rows)
            for column in ("current_demand", "proposed_demand")
        )
        assert before == pytest.approx(60)
        assert (
            after == pytest.approx(60)
            if capture == 1 or store == 3
            else 61 < after < 60 / capture
        )


def test_model_outperforms_random_baseline_on_holdout_weeks(spark, data_dir):
    losses = preferences.choice_model_holdout_loss(
        spark, f"{data_dir}/sf0.01"
    ).collect()
    assert (
        sum(row.choices * (row.blind_log_loss - row.model_log_loss) for row in losses)
        > 0
    )
    assert (
        sum(row.choices * (row.blind_log_loss - row.appeal_log_loss) for row in losses)
        > 0
    )


def test_training_data_excludes_holdout_weeks(spark):
    shelves = create_df(spark, "fiscal_weeks array<int>", [([1, 2, 3],)])
    choices = create_df(spark, "fiscal_week int", zip([1, 3]))
    train = choice_model.ChoiceData(shelves, None, choices).before(3)
    assert collect_sorted_rows(train.shelves) == [([1, 2],)] and collect_sorted_rows(
        train.choices
    ) == [(1,)]


def test_forecast_is_finite_for_every_shelf(spark, warehouse):
    rows = preferences.range_aware_choice_model(spark, warehouse.folder).collect()
    change_counts = Counter(row.change for row in rows)
    assert change_counts["added"] == change_counts["dropped"] > 0
    assert len({row[:6] for row in rows}) == len(rows)
    assert all(
        0 <= value < math.inf
        for row in rows
        for value in (row.current_demand, row.proposed_demand)
    )
