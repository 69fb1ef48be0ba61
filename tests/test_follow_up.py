from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfsmith.operators.delisting import compute_delisting_risk
from shelfsmith.operators.follow_up import build_transfer_plan
from shelfsmith.queries import choice
from shelfsmith.settings import DEFAULTS, SEASONS
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.expected import ExpectedResults
from tests.support.tables import create_df, table


@pytest.fixture(scope="module")
def season_results(warehouse, expected):
    def get_expected_results(season):
        source = (
            ExpectedResults.of_folder(warehouse.folder, season=season)
            if season.look_alikes
            else expected
        )
        rows = source["season_results"]
        assert {"Both", "Optim", "Current"} <= set(rows["decision"].to_pylist())
        return rows.add_column(0, "season", pa.repeat(season.name, len(rows)))

    return {name: get_expected_results(season) for name, season in SEASONS.items()}


def test_exports_each_season_without_splitting_runs_across_files(
    spark, warehouse, season_results
):
    results = choice.export_range_results(spark, warehouse.folder)
    assert_same_rows(results, pa.concat_tables(season_results.values()))
    exported = spark.read.csv(
        results.inputFiles(), header=True, multiLine=True, escape='"'
    )
    file_counts = exported.groupBy("season", "store_id", "div_group").agg(
        F.count_distinct("_metadata.file_path")
    )
    assert {row[3] for row in file_counts.collect()} == {1}


def test_other_seasons_are_scored_with_their_own_similar_stores(
    spark, warehouse, season_results
):
    scored = choice.score_other_seasons(spark, warehouse.folder)
    assert_same_rows(
        scored,
        pa.concat_tables(season_results[name] for name in ("ss", "basic")).select(
            scored.columns
        ),
    )


def test_rejects_unknown_season():
    with pytest.raises(ValueError, match="fw, ss, basic"):
        DEFAULTS.for_season("autumn")


def test_backtest_uses_pre_cutoff_data_and_evaluates_on_later_sales(spark, warehouse):
    expected_rows = ExpectedResults.of_folder(
        warehouse.folder, loaded_before=date(2017, 12, 1)
    )["decision_outcomes"]
    assert sum(expected_rows["later_units"].to_pylist()) > 0
    assert_same_rows(
        choice.backtest_range_decisions(spark, warehouse.folder), expected_rows
    )


def test_transfer_plan_matches_supply_to_demand_by_cumulative_units(spark):
    demand = [
        (1, 7, "Optim", 3.2),
        (2, 7, "Optim", 3 + 1e-12),
        (3, 7, "Optim", 2.0),
        (1, 9, "Optim", 1.0),
    ]
    stock = [
        (4, 7, 5.5),
        (5, 7, 2.0),
        (6, 7, 0.5),
        (7, 7, None),
        (4, 8, 2.0),
        (5, 9, 3.0),
    ]
    decision_rows = [
        *demand,
        *((store, product, "Current", 9.0) for store, product, _ in stock),
        (8, 7, "Both", 1.0),
    ]
    plan = build_transfer_plan(
        create_df(
            spark,
            "store_id bigint, product_id bigint, decision string, expected_units double",
            decision_rows,
        ),
        create_df(
            spark,
            "store_id bigint, product_id bigint, on_hand double",
            [*stock, (8, 7, 4.0)],
        ),
    )
    transfers = [
        (7, 4, 1, "transfer", 4),
        (7, 4, 2, "transfer", 1),
        (7, 5, 2, "transfer", 2),
        (9, 5, 1, "transfer", 1),
    ]
    assert_same_rows(
        plan,
        [
            *transfers,
            (7, None, 3, "order", 2),
            (8, 4, None, "clear", 2),
            (9, 5, None, "clear", 2),
        ],
    )


def test_delisting_risk_splits_basket_margin_and_limits_substitutes_to_division_group(
    spark,
):
    divisions = {1: 41, 2: 41, 3: 41, 5: 43, 6: 38}
    products = table(
        spark,
        "products",
        *({"product_id": p, "div_no": div} for p, div in divisions.items())
    )
    decision_rows = [(1, product, "41_43", "Current") for product in (1, 2, 3)] + [
        (2, 5, "41_43", "Both")
    ]
    decisions = create_df(
        spark,
        "store_id bigint, product_id bigint, div_group string, decision string",
        decision_rows,
    )
    sales = [
        # Member 10's other purchases are outside the division group. Member 11 buys a retained product in it.
        *(
            (1, 10, 1, 2.0),
            (1, 10, 1, 2.0),
            (1, 10, 2, None),
            (1, 10, 6, 9.0),
            (1, 10, 99, 50.0),
        ),
        *((2, 11, 1, 1.0), (3, 11, 5, 7.0)),
        *((4, None, 2, 3.0), (4, None, 5, -4.5)),
    ]
    lines = [
        dict(zip(("ticket_id", "member_id", "product_id", "margin_amt"), sale))
        for sale in sales
    ]
    other_store_line = {
        "store_id": 2,
        "member_id": 10,
        "product_id": 5,
        "margin_amt": 50.0,
    }
    actual = compute_delisting_risk(
        decisions, table(spark, "pos_lines", *lines, other_store_line), products
    )
    expected_rows = [
        (1, 1, 2, 1, 2, 5.0, 4.5),
        (1, 2, 1, 1, 2, 3.0, 0.0),
        (1, 3, 0, 0, 0, 0.0, 0.0),
    ]
    assert collect_sorted_rows(actual.drop("div_group")) == expected_rows
