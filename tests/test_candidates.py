from dataclasses import replace
from datetime import date

from shelfsmith.operators import candidates, members, valuation
from shelfsmith.settings import DEFAULTS, CandidateRules
from shelfsmith.sources import schemas
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import create_df, table

SMALL_CANDIDATE_SETTINGS = replace(
    DEFAULTS, candidates=CandidateRules(top_members=2, neighbours=5)
)


def test_top_members_sorts_nulls_last_and_breaks_ties_by_lowest_id(spark):
    df = table(
        spark,
        "store_members",
        (1, 1, None),
        (1, 3, 5),
        (1, 2, 5),
        (1, 4, 1),
        (2, 1, None),
    )
    assert_same_rows(
        members.top_members(df, SMALL_CANDIDATE_SETTINGS),
        [(1, 2, 5, 1), (1, 3, 5, 2), (2, 1, None, 1)],
    )


def test_top_member_in_two_stores_gets_fewer_distinct_neighbours(spark):
    top_members = table(spark, "store_members", (8, 1, 1), (9, 1, 1))
    similar = table(
        spark,
        "similar_members",
        (5, 1, 30, None),
        *[(5, 1, 20, 0.1)] * 6,
        (5, 2, 40, 0.0)
    )
    nearest = members.nearest_members(similar, top_members, SMALL_CANDIDATE_SETTINGS)
    actual = collect_sorted_rows(
        nearest, "neighbour_rank", "similar_member_id", "top_store_id"
    )
    assert actual == [(1, 30, 8), (2, 30, 9), (3, 20, 8), (4, 20, 8), (5, 20, 8)]


def test_duplicate_pool_rows_multiply_units_but_not_buyers(spark):
    pool = create_df(
        spark, "store_id bigint, similar_member_id bigint", [(5, 1), (5, 1), (5, 2)]
    )
    lines = [
        {"store_id": 5, "units": 50},
        {"store_id": 10, "units": 3},
        {"store_id": 9300, "units": -1},
    ]
    lines = table(
        spark, "pos_lines", *lines, {"member_id": 2, "store_id": 9, "units": None}
    )
    purchases = candidates.aggregate_season_purchases(
        lines, table(spark, "products", {})
    )
    pool_purchases = candidates.aggregate_pool_purchases(pool, purchases)
    assert collect_sorted_rows(pool_purchases, "units", "buyers", "source_stores") == [
        (4, 2, "9,10,9300")
    ]
    assert collect_sorted_rows(
        candidates.count_pool_buyers(
            candidates.get_other_store_purchases(pool, purchases)
        )
    ) == [(5, 7, 4, 2)]


def test_skewed_member_in_every_pool_has_bounded_join_fanout(spark):
    stores, products = range(20), range(50)
    pool = create_df(
        spark,
        "store_id bigint, similar_member_id bigint",
        [(store, 1) for store in stores],
    )
    rows = [(1, store, product, 1) for store in stores for product in products]
    purchases = create_df(
        spark,
        "member_id bigint, store_id bigint, product_id bigint, units bigint",
        rows,
    )
    assert candidates.get_other_store_purchases(pool, purchases).count() == 2 * len(
        rows
    )

    requested = create_df(
        spark,
        "store_id bigint, product_id bigint",
        [(store, store) for store in stores],
    )
    other_store_purchases = candidates.get_other_store_purchases(
        pool, purchases, requested
    )
    assert other_store_purchases.count() == 2 * len(stores)
    assert_same_rows(
        candidates.pool_demand(other_store_purchases),
        [(store, store, 19) for store in stores],
    )


def test_product_is_eligible_unless_received_or_above_stock_threshold(spark):
    products = create_df(
        spark,
        "store_id bigint, product_id bigint",
        [(1, product) for product in range(1, 6)],
    )
    receipts = table(
        spark,
        "daily_receipts",
        {"sku_id": 1001, "units": 0},
        {"sku_id": 2001, "units": None},
    )
    on_hand = [(3001, 5), (4001, 3), (4002, 3)]
    stock = table(
        spark,
        "weekly_stock",
        *({"sku_id": sku, "units": units} for sku, units in on_hand)
    )
    positions = candidates.compute_stock_positions(
        candidates.aggregate_product_week_stock(stock)
    )
    eligible = candidates.filter_eligible_products(
        products, candidates.sum_received_units(receipts), positions
    )
    assert_same_rows(eligible, [(1, 2, 0), (1, 3, 5), (1, 5, 0)])


def test_best_donors_keep_ties_and_closest_donor_uses_all_candidates(spark):
    similar = table(
        spark,
        "similar_stores",
        (1, 2, 5),
        (1, 2, 5),
        (1, 3, None),
        (1, 4, 9),
        (1, 5, 99),
    )
    sales = [
        (2, 7, 104, 41, 6),
        (2, 8, 104, 41, 4),
        (3, 7, 104, 41, 6),
        (4, 7, 104, 41, 1),
    ]
    units = create_df(
        spark,
        "store_id bigint, product_id bigint, bu_no int, div_no int, units bigint",
        sales,
    )
    donors = candidates.select_best_donors(
        candidates.get_donor_candidates(similar, units).filter("product_id = 7"), units
    )
    assert_same_rows(
        donors, [(1, 7, 2, 5, 6, 9, 10, None), (1, 7, 3, None, 6, 9, 6, None)]
    )


def test_two_stock_counts_in_latest_week_are_averaged_and_double_sales(spark):
    sales = candidates.aggregate_store_sales(
        table(spark, "pos_lines", {"units": 3}), table(spark, "products", {})
    )
    counts = [
        {"units": 1},
        {"units": 3, "week_end": date(2017, 6, 9)},
        {"units": 50, "fiscal_week": 201718},
    ]
    positions = candidates.compute_stock_positions(
        candidates.aggregate_product_week_stock(table(spark, "weekly_stock", *counts))
    )
    assert_same_rows(
        candidates.summarize_existing_products(sales, positions),
        [(1, 7, 6, 2.0, 0.75, 10.0, 0.5)],
    )


def test_new_products_are_scaled_and_compared_with_the_median(spark):
    existing = {"store_id": 1, "div_no": 41, "kind": "existing", "donor_store_id": 1}
    new = existing | {
        "kind": "new",
        "donor_store_id": 0,
        "div_no": 43,
        "donor_units": 8,
    }
    new |= {
        "store_div_units": 1,
        "donor_div_units": 2,
        "member_count": 1,
        "max_member_count": 4,
    }
    rows = [
        existing | {"product_id": 1, "units": 2},
        existing | {"product_id": 2, "units": 4},
        new | {"product_id": 2},
        new | {"product_id": 3},
        new | {"product_id": 4},
        new | {"product_id": 4, "member_count": 4},
        new | {"product_id": 5, "max_member_count": 0},
        new | {"product_id": 6, "store_div_units": None},
        new | {"product_id": 7, "div_no": 12},
    ]
    prepared = valuation.prepare_products(
        create_df(spark, schemas.STORE_PRODUCTS_SCHEMA, rows)
    )
    assert collect_sorted_rows(
        prepared, "product_id", "kind", "scaled_units", "median_units"
    ) == [
        (1, "existing", None, 3.0),
        (2, "existing", None, 3.0),
        (3, "new-lessthanmedian", 3.0, 3.0),
        (4, "new", 6.0, 3.0),
    ]
