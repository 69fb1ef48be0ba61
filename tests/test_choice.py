import math
import random
from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfsmith.operators import choice, picking
from shelfsmith.settings import DEFAULTS, ChoiceRules
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import create_df

CANDIDATES_SCHEMA = """store_id bigint, product_id bigint, div_group string, kind string, class_key string,
    potential_profit double, slots bigint"""
FACTORS_SCHEMA = """store_id bigint, div_group string, class_key string, price_class string, elasticity_sign int,
    factor double"""
# Exact ties, near ties and values just outside the tie tolerance, including across classes a factor of e apart.
PROFITS = [
    base * (1 + delta)
    for base in (1.0, math.e, 5.0)
    for delta in (0, 1e-15, 7e-10, 14e-10)
]


def make_candidate(product_id, class_key, profit, slots, store_id=1, kind="new"):
    values = (store_id, product_id, "7", kind, class_key, profit, slots)
    return dict(
        zip((column.split()[0] for column in CANDIDATES_SCHEMA.split(",")), values)
    )


def make_factor_rows(signs, store_id=1):
    return [
        (store_id, "7", *pair, sign, math.exp(-sign)) for pair, sign in signs.items()
    ]


def random_run(seed, size, slots, store_id=1):
    rng = random.Random(seed)
    ids = rng.sample(range(1000), size)
    rows = [
        make_candidate(product, rng.choice("abc"), rng.choice(PROFITS), slots, store_id)
        for product in ids
    ]
    return rows, {
        (a, b): rng.choice([-1, 0, 1])
        for a in "abc"
        for b in "abc"
        if rng.random() < 0.8
    }


def brute_force_picks(rows, signs):
    picks = enumerate(brute_force.greedy_select(rows, signs, rows[0]["slots"]), start=1)
    return [
        (row["store_id"], row["product_id"], "7", row["class_key"], rank, score)
        for rank, (row, score) in picks
    ]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(seed=st.integers(0, 10**6), size=st.integers(1, 25), slots=st.integers(0, 30))
def test_selection_from_top_candidate_per_class_matches_brute_force(seed, size, slots):
    rows, signs = random_run(seed, size, slots)
    state = pa.Table.from_pylist([row | {"picked": 0, "pressure": 0} for row in rows])
    columns = [
        [pair[0] for pair in signs],
        [pair[1] for pair in signs],
        list(signs.values()),
    ]
    picks = picking.pick_next(
        state, pa.table(columns, ["class_key", "price_class", "elasticity_sign"]), 100
    )
    assert_same_rows(picks, brute_force_picks(rows, signs))


def test_multi_pass_selection_matches_brute_force_for_large_runs(spark, monkeypatch):
    runs = {
        1: random_run(1, 400, 14),
        2: random_run(2, 4, 3, store_id=2),
        3: random_run(3, 7, 20, store_id=3),
    }
    candidates = create_df(
        spark, CANDIDATES_SCHEMA, [row for rows, _ in runs.values() for row in rows]
    )
    factors = create_df(
        spark,
        FACTORS_SCHEMA,
        [
            row
            for store, (_, signs) in runs.items()
            for row in make_factor_rows(signs, store)
        ],
    )
    rows_per_pass, original_pick = [], choice._pick
    monkeypatch.setattr(
        choice,
        "_pick",
        lambda state, *args: rows_per_pass.append(state.count())
        or original_pick(state, *args),
    )

    picks = choice.select_greedy(
        candidates, factors, replace(DEFAULTS, choice=ChoiceRules(picks_per_pass=5))
    )
    assert_same_rows(
        picks, [row for run in runs.values() for row in brute_force_picks(*run)]
    )
    assert len(rows_per_pass) == 4 and max(rows_per_pass) < 80


def test_log_scores_avoid_float_overflow_and_underflow(spark):
    rows = [
        make_candidate(product, "a", 1.0 + product, 2000, kind="existing")
        for product in range(2000)
    ]
    candidates = create_df(
        spark, CANDIDATES_SCHEMA, [*rows, make_candidate(5000, "b", 2.0, 2000)]
    )
    factors = create_df(
        spark, FACTORS_SCHEMA, make_factor_rows({("a", "a"): -1, ("b", "a"): 1})
    )

    picks = choice.select_greedy(candidates, factors)
    assert_same_rows(
        choice.score_selected_products(picks, candidates, factors),
        [
            (1, p, "7", 2000 - p, math.log(1 + p) + 1999 - p, math.log(1 + p) + 1999)
            for p in range(2000)
        ],
    )
    range_log_score = math.log(2000 * 2001 / 2) + 1999
    assert_same_rows(
        choice.score_additions(candidates, factors),
        [(1, 5000, "7", math.log(2) - 2000, range_log_score)],
    )


def test_addition_to_empty_range_is_scored_by_its_own_profit(spark):
    additions = choice.score_additions(
        create_df(spark, CANDIDATES_SCHEMA, [make_candidate(1, "a", math.e, 1)]),
        create_df(spark, FACTORS_SCHEMA, []),
    )
    assert_same_rows(additions, [(1, 1, "7", 1.0, 1.0)])


@pytest.mark.parametrize("method, order", [("seed", [1, 2, 3]), ("greedy", [1, 2, 4])])
def test_only_greedy_selection_rescores_after_each_pick(spark, method, order):
    rows = [
        make_candidate(1, "a", 10.0, 3),
        make_candidate(2, "b", 5.0, 3),
        make_candidate(3, "b", 5.0, 3),
        make_candidate(4, "c", 6.0, 3),
    ]
    factors = create_df(
        spark, FACTORS_SCHEMA, make_factor_rows({("b", "a"): -1, ("b", "b"): 1})
    )
    picks = choice.select_range(
        create_df(spark, CANDIDATES_SCHEMA, rows),
        factors,
        replace(DEFAULTS, choice=ChoiceRules(method)),
    )
    assert collect_sorted_rows(picks, "pick_rank", "product_id") == list(
        enumerate(order, start=1)
    )
