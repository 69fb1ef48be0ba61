"""Check that expensive operators shuffle and materialize no more rows than necessary."""

import math
import re
from datetime import date
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfsmith import Warehouse
from shelfsmith.jobs import validation
from shelfsmith.operators import (
    choice_model,
    delisting,
    demand,
    nearest_sets,
    purchases,
    ranges,
    recommendations,
    window_search,
)
from shelfsmith.plans.choice import ChoicePlan
from shelfsmith.plans.elasticity import ElasticityPlan
from shelfsmith.queries.choice import score_other_seasons
from shelfsmith.settings import DEFAULTS
from shelfsmith.sources.files import write_table
from shelfsmith.sources.workspace import materialize
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import create_df, table

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_shuffle_keys(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    exchanges = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    return [set(re.findall(r"(\w+)#", keys)) for keys in exchanges]


def test_pair_with_many_common_items_is_materialized_once(spark, monkeypatch):
    materialized = {}

    def spy_materialize(df, label):
        materialized[label] = materialize(df, label)
        return materialized[label]

    monkeypatch.setattr(nearest_sets, "materialize", spy_materialize)
    items = [(set_id, item) for set_id in range(5) for item in (*range(6), 10 + set_id)]
    neighbours = nearest_sets.find_nearest_sets(
        create_df(spark, "set_id bigint, item bigint", items), 0.25, k=4
    )
    assert collect_sorted_rows(neighbours, "overlap") == [(0.75,)] * 20
    assert materialized["likely_pairs"].count() == 10 and "steps" not in materialized


def test_scored_candidates_exclude_duplicates_and_products_that_cannot_reach_top_k(
    spark,
):
    # Member 1 bought the bestseller and a product from a low-volume division.
    rows = [(2, 1, product, 1000 - product, 41) for product in range(50)]
    rows += [(2, 1, product, 1, 43) for product in range(50, 100)] + [
        (1, 1, 0, 1, 41),
        (1, 1, 50, 1, 43),
    ]
    schema = "member_id bigint, store_id bigint, product_id bigint, weight bigint, division int"
    candidates = recommendations.generate_scored_candidates(
        create_df(spark, schema, rows), k=35
    ).filter("member_id = 1")
    assert collect_sorted_rows(candidates, "product_id") == list(zip(range(36)))


def create_single_shelf_model(spark):
    """Build a model with two equally appealing products. Member 1 prefers the first; member 2 is unseen."""
    shelf_schema = "store_id bigint, div_no int, product_type string, season string, season_status string"
    shelf_values = (1, 41, "Top", "fall", "current", "tag")
    styles = [(1, "Slim"), (2, "Wide")]

    def create_shelf_df(extra_schema, *rows):
        return create_df(
            spark,
            f"{shelf_schema}, type_tag string, {extra_schema}",
            [shelf_values + row for row in rows],
        )

    offered = create_shelf_df("product_id bigint, style string", *styles)
    data = choice_model.ChoiceData(
        shelves=create_shelf_df("fiscal_weeks array<int>", ([1],)),
        options=offered.select("type_tag", "product_id", "style"),
        choices=create_shelf_df("member_id bigint, product_id bigint", (1, 1), (2, 2)),
    )
    model = choice_model.ChoiceModel(
        create_df(spark, "product_id bigint, appeal double", [(1, 1.0)]),
        create_df(
            spark, "member_id bigint, style string, taste double", [(1, "Slim", 3.0)]
        ),
    )
    return model, data, offered.drop("type_tag")


def test_demand_forecast_does_not_shuffle_by_member_and_style(spark, configure):
    configure(NO_BROADCAST)
    model, data, offered = create_single_shelf_model(spark)
    forecast = choice_model.predict_demand(
        model, data, offered.selectExpr("*", "true current", "true proposed")
    )
    assert {"member_id", "style"} not in get_shuffle_keys(forecast)
    assert_same_rows(
        forecast.select("product_id", "current_demand"), [(1, 1.25), (2, 0.75)]
    )


def test_store_totals_are_reused_across_seasons(spark):
    tables = {
        name: table(spark, name, {}) for name in ("pos_lines", "products", "price_feed")
    }
    spring = DEFAULTS.for_season("ss")
    similarity_row = {
        "season": spring.season.look_alikes,
        "store_id": 2,
        "similar_store_id": 1,
    }
    similarity_only = {
        "season_similar_stores": table(spark, "season_similar_stores", similarity_row)
    }
    totals = ElasticityPlan(Warehouse(spark, "", tables)).stored_totals
    data = ElasticityPlan(
        Warehouse(spark, "", similarity_only), spring, totals=totals
    ).data
    assert_same_rows(
        data.select("store_id", "log_units", "log_price"), [(2, 0.0, math.log(9.99))]
    )


def test_classes_with_same_sales_weeks_share_normal_equations(monkeypatch):
    equations_spy = Mock(wraps=window_search._normal_equations)
    monkeypatch.setattr(window_search, "_normal_equations", equations_spy)
    log_prices = np.random.default_rng(0).random((3, 12))
    rows = [
        {
            "store_id": 1,
            "div_group": "7",
            "class_key": str(key),
            "cal_week": week,
            "log_price": price,
        }
        | {"log_units": None if (key, week) == (1, 5) else -(key + 1) * price}
        for (key, week), price in np.ndenumerate(log_prices)
    ]
    fits = window_search.fit_all_prices(pa.Table.from_pylist(rows), 6, True)
    assert_same_rows(
        fits.select(["class_key", "own_elasticity"]),
        [("0", -1.0), ("1", -2.0), ("2", -3.0)],
    )
    assert equations_spy.call_count == 2


def test_single_input_partition_is_sorted_by_multiple_tasks(spark, out, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    days = [date(2017, 6, day) for day in range(1, 29)]
    tables = {
        "pos_lines": table(
            spark, "pos_lines", *({"tran_date": day} for day in days)
        ).coalesce(1),
        "fiscal_calendar": table(
            spark, "fiscal_calendar", *({"cal_date": day} for day in days)
        ),
        "products": table(spark, "products", {}),
    }
    assert_same_rows(
        validation.validate_pos_lines(Warehouse(spark, "", tables), out),
        [(1, "ok", 28, 28)],
    )
    assert len(validation.read_valid_lines(spark, out).inputFiles()) > 1


def test_range_options_use_one_week_per_state(spark, monkeypatch):
    join_spy = Mock(wraps=ranges.join_shelves)
    monkeypatch.setattr(ranges, "join_shelves", join_spy)
    shelf_cols = dict.fromkeys(
        [*ranges.STORE_SHELF_KEYS, "product_label", "range_tag"], F.lit("a")
    )
    carried = (
        spark.range(20)
        .selectExpr("id div 2 fiscal_week", "id % 2 product_id")
        .withColumns(shelf_cols)
    )
    tags = (
        spark.range(1)
        .selectExpr("sequence(id, 9) fiscal_weeks", "'prd' level")
        .withColumns(shelf_cols)
    )
    assert_same_rows(ranges.get_range_options(carried, tags), [("a", 0), ("a", 1)])
    assert ranges.explode_weeks(join_spy.call_args.args[1]).count() == 1


def test_wide_shelf_join_matches_state_weeks_without_shuffling_by_week(spark):
    shelf_cols = dict.fromkeys(ranges.STORE_SHELF_KEYS, F.col("id") * 0)
    lines = (
        spark.range(30)
        .withColumns({**shelf_cols, "fiscal_week": F.col("id")})
        .drop("id")
    )
    states = spark.range(2).withColumns(
        {**shelf_cols, "fiscal_weeks": F.sequence("id", F.lit(19), F.lit(2))}
    )
    joined = ranges.join_wide_shelves(lines, states)
    assert not any("fiscal_week" in keys for keys in get_shuffle_keys(joined))
    assert collect_sorted_rows(joined, "fiscal_week", "id") == [
        (week, week % 2) for week in range(20)
    ]


def test_store_ranges_does_not_shuffle_by_week(spark):
    columns = [*ranges.STORE_SHELF_KEYS, "class_path", "line_path", "attr_type"]
    rows = [(1, "a"), (2, "b"), (2, "a"), (3, "a"), (3, "a"), (4, None)]
    carried = create_df(spark, "fiscal_week int, product_label string", rows)
    states = ranges.store_ranges(
        carried.withColumns(dict.fromkeys(columns, F.lit("x")))
    )
    assert not any("fiscal_week" in keys for keys in get_shuffle_keys(states))
    shelf_states = states.filter("level = 'prd'").select("fiscal_weeks", "fingerprint")
    assert_same_rows(shelf_states, [([1, 3], "a"), ([2], "a,b"), ([4], None)])


def test_pooled_weekly_demand_is_aggregated_without_extra_shuffle(spark, configure):
    configure(NO_BROADCAST)
    lines = table(
        spark,
        "pos_lines",
        {},
        {"store_id": 2, "units": 4},
        {"tran_date": date(2017, 7, 5)},
    )
    similar = table(spark, "similar_stores", (3, 1, None), (3, 1, None), (3, 2, None))
    pooled = demand.class_week_demand(lines, table(spark, "products", {}), similar)
    assert get_shuffle_keys(pooled).count(set(demand.STORE_CLASS_WEEK_KEYS)) == 1
    assert collect_sorted_rows(pooled, "store_id", "units") == [(3, 1), (3, 5)]


def test_score_other_seasons_reuses_totals(spark, monkeypatch):
    totals = object()
    mock_from_warehouse = Mock(side_effect=InterruptedError)
    monkeypatch.setattr(ElasticityPlan, "stored_totals", totals)
    monkeypatch.setattr(ChoicePlan, "from_warehouse", mock_from_warehouse)
    with pytest.raises(InterruptedError):
        score_other_seasons(spark, "")
    assert [
        call.kwargs.get("totals") for call in mock_from_warehouse.call_args_list
    ] == [totals, totals]


def test_log_loss_does_not_shuffle_by_member_and_style(spark, configure):
    configure(NO_BROADCAST)
    model, data, _ = create_single_shelf_model(spark)
    log_loss = choice_model.compute_choice_log_loss(model, data.choices, data.options)
    assert {"member_id", "style"} not in get_shuffle_keys(log_loss)
    assert_same_rows(
        log_loss, [(41, 2, math.log(4 / 3 * 2) / 2, math.log(2), math.log(2))]
    )


def test_flagging_dropped_products_scans_pos_lines_once(spark, out):
    lines = write_table(table(spark, "pos_lines", {}, {"store_id": 2}), out)
    dropped = create_df(spark, "store_id bigint, product_id bigint", [(1, 7)])
    flagged = delisting._flag_dropped_product_lines(
        dropped, lines, table(spark, "products", {}), DEFAULTS
    )
    assert (
        flagged._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    )
    assert collect_sorted_rows(flagged, "store_id", "product_id") == [(1, 7), (2, None)]


def create_single_shelf_tags(spark):
    schema = """store_id bigint, fiscal_weeks array<int>, div_no int, product_type string, season string,
        season_status string, level string, level_key string, range_tag string"""
    level_keys = {"prd": "", "cls": "41_1_2", "ln": "41_1", "ima": "Slim"}
    shelf_values = (1, [201719], 41, "Top", "fall", "current")
    return create_df(
        spark,
        schema,
        [(*shelf_values, level, key, level) for level, key in level_keys.items()],
    )


def test_purchase_aggregation_and_master_joins_share_one_shuffle(spark, configure):
    configure(NO_BROADCAST)
    lines = table(spark, "pos_lines", {}, {}, {"member_id": 2})
    products = table(spark, "products", {})
    weekly_purchases = purchases.aggregate_member_week_purchases(
        lines, products, create_df(spark, "div_no int", [(41,)])
    )
    tagged = purchases.tag_purchases(
        weekly_purchases,
        table(spark, "product_attrs", {}),
        create_single_shelf_tags(spark),
    )
    # The POS lines and both master tables are each shuffled once by product.
    assert (
        sum(bool(keys & {"member_id", "_copy"}) for keys in get_shuffle_keys(tagged))
        == 3
    )
    assert collect_sorted_rows(tagged, "member_id", "units", "type_tag") == [
        (1, 2, "prd"),
        (2, 1, "prd"),
    ]


def test_choice_validation_and_deduplication_share_one_shuffle(
    spark, configure, monkeypatch
):
    configure(NO_BROADCAST)
    monkeypatch.setattr(choice_model, "materialize", lambda df, _: df)
    tags = create_single_shelf_tags(spark)
    options = create_df(spark, "type_tag string, product_id bigint", [("prd", 7)])
    rows = [(1, 7, 1), (1, 7, 3), (2, 7, 0), (3, 8, 1)]
    member_purchases = create_df(
        spark, "member_id bigint, product_id bigint, units bigint", rows
    )
    tagged = member_purchases.crossJoin(
        ranges.explode_weeks(ranges.get_shelf_tags(tags))
    )
    choices = choice_model.ChoiceData.of(
        tagged, tags, options, table(spark, "product_attrs", {})
    ).choices
    assert get_shuffle_keys(choices) == [set(ranges.OPTION_KEYS)] * 2
    assert collect_sorted_rows(choices, "member_id", "product_id") == [(1, 7)]
