"""Tests for price feed reconciliation. All feeds, including their malformed rows, are synthetic."""

import random
from collections import Counter
from datetime import date, timedelta

from shelfsmith import cli
from shelfsmith.functions.keys import CLASS_KEY
from shelfsmith.operators import prices
from shelfsmith.operators.price_revisions import (
    diff_price_feeds,
    find_stale_class_prices,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import table


def day(number):
    return date(2017, 6, 4) + timedelta(number)


def create_price_feed(spark, records, width):
    """Build a price feed from (store, product, start day, price) tuples, padding IDs to ``width``."""
    columns = "store_nbr", "product_nbr", "start_date", "price"
    raw_rows = (
        (
            f"{store:0{width}}",
            f"{product:{width}}",
            str(day(start)),
            f"{price:.{width}f}",
        )
        for store, product, start, price in records
    )
    return table(spark, "price_feed", *(dict(zip(columns, row)) for row in raw_rows))


def generate_feed_versions(seed, changes):
    rng = random.Random(seed)

    def generate_records(count):
        return [
            (*map(rng.randrange, (5, 6, 16)), rng.choice([0, 5, 5, 7.5]))
            for _ in range(count)
        ]

    old_records = generate_records(400)
    return old_records, old_records[changes:] + generate_records(changes)


def reference_revisions(old_records, new_records):
    for key in {record[:3] for record in old_records + new_records}:
        store, product, start = key
        old, new = (
            Counter(record[3] for record in side if record[:3] == key)
            for side in (old_records, new_records)
        )
        if not old or not new:
            outcome = "cancelled" if old else "new"
        else:
            outcome = (
                "unchanged"
                if old == new
                else "restated" if min(old) == min(new) else "repriced"
            )
        counts = (subset.total() for subset in (old & new, old - new, new - old))
        min_prices = (float(min(side)) if side else None for side in (old, new))
        yield store, 41, 5, 1, product, day(start), *counts, *min_prices, outcome


def test_diff_counts_duplicates_and_ignores_padding(spark):
    old_records, new_records = generate_feed_versions(1, changes=120)
    expected_rows = list(reference_revisions(old_records, new_records))
    assert len({row[-1] for row in expected_rows}) == 5
    assert_same_rows(
        diff_price_feeds(
            create_price_feed(spark, old_records, 1),
            create_price_feed(spark, new_records, 6),
        ),
        expected_rows,
    )


def test_classes_with_changed_pooled_prices_are_marked_stale(spark):
    feeds = [
        create_price_feed(spark, records, 2)
        for records in generate_feed_versions(2, changes=15)
    ]
    products = table(
        spark, "products", *({"product_id": n, "class_no": n or None} for n in range(6))
    )
    similar_store_rows = [
        (n, (n + offset) % 5, 1) for n in range(5) for offset in (1, 2, 2)
    ]
    similar_stores = table(spark, "similar_stores", *similar_store_rows)

    def collect_intervals(feed):
        weekly_prices = prices.compute_sku_week_min_price(
            prices.get_valid_prices(feed), products
        )
        return set(
            collect_sorted_rows(
                prices.build_class_price_intervals(weekly_prices, similar_stores)
            )
        )

    old, new = map(collect_intervals, feeds)
    stale = set(
        collect_sorted_rows(
            find_stale_class_prices(diff_price_feeds(*feeds), products, similar_stores),
            "store_id",
            *CLASS_KEY,
        )
    )
    assert (
        set() < {row[:5] for row in old ^ new} <= stale < {row[:5] for row in old | new}
    )


def test_empty_feed_cancels_all_prices(spark):
    feed = table(spark, "price_feed", {}, {})
    empty_feed = table(spark, "price_feed")
    assert collect_sorted_rows(
        diff_price_feeds(feed, empty_feed), "withdrawn", "outcome"
    ) == [(2, "cancelled")]
    assert diff_price_feeds(empty_feed, empty_feed).collect() == []


def test_reconcile_prices_command_writes_revisions_and_stores_to_refit(
    spark, tmp_path, out
):
    # Cases by day: corrected, malformed, repriced above the weekly minimum, unchanged, and repriced after the fit window.
    raw_prices = {
        0: ("12,99", "12.99"),
        7: ("8", "N/A"),
        14: ("9", "7"),
        15: ("5", " 5.00"),
        400: ("9", "7"),
    }
    for version, name in enumerate(("first", "second")):
        rows = (
            {"start_date": str(day(start)), "price": pair[version]}
            for start, pair in raw_prices.items()
        )
        table(spark, "price_feed", *rows).write.parquet(
            f"{tmp_path}/{name}/price_feed.parquet"
        )
    table(spark, "products", {}).write.parquet(f"{tmp_path}/first/products.parquet")
    similar_stores = table(spark, "similar_stores", (1, 2, 1), (2, 1, 1), (2, 1, 9))
    similar_stores.write.parquet(f"{tmp_path}/first/similar_stores.parquet")

    cli.main(
        [
            "--warehouse",
            f"{tmp_path}/first",
            "--out",
            out,
            "reconcile-prices",
            f"{tmp_path}/second",
        ]
    )
    outcomes = collect_sorted_rows(
        spark.read.parquet(f"{out}/price_revisions"), "start_date", "outcome"
    )
    assert outcomes == list(
        zip(
            map(day, raw_prices),
            ["new", "cancelled", "repriced", "unchanged", "repriced"],
        )
    )
    stale = spark.read.parquet(f"{out}/stale_class_prices_fw")
    assert_same_rows(stale, [(2, 104, 41, 1, 2, 2, 1, 201723, 201724)])
