import random
from collections import defaultdict
from datetime import date, datetime, time, timedelta
from functools import partial

import pytest

from shelfsmith.sources.batch_log import BatchLog
from shelfsmith.streaming.sales import maintain_price_response
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.faults import stopped_at


@pytest.fixture(autouse=True)
def few_state_partitions_where_the_clocks_change(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.session.timeZone": "America/Chicago",
        }
    )


def day(offset):
    return date(2017, 10, 1) + timedelta(days=offset)


def price(start, amount, loaded, sku_no=1):
    fields = {
        "sku_nbr": str(sku_no),
        "start_date": str(day(start)),
        "price": str(amount),
    }
    return fields | {"loaded_at": datetime.combine(day(loaded), time(2))}


def sale(sold, units, loaded, sku_no=1):
    loaded_at = datetime.combine(day(loaded), time(2))
    return {
        "sku_id": 7000 + sku_no,
        "tran_date": day(sold),
        "units": units,
        "loaded_at": loaded_at,
    }


def reference_price_response(prices, sales):
    prices_by_key = defaultdict(list)
    for row in prices:
        prices_by_key[
            int(row["sku_nbr"]), date.fromisoformat(row["start_date"])
        ].append(float(row["price"]))
    latest_prices = {}
    for (sku_no, start), amounts in sorted(prices_by_key.items()):
        sku_sales = (row for row in sales if row["sku_id"] == 7000 + sku_no)
        lag_units = [
            ((row["tran_date"] - start).days, row["units"]) for row in sku_sales
        ]
        before, after = (
            sum(units for lag, units in lag_units if min_lag <= lag < min_lag + 14)
            for min_lag in (-14, 0)
        )
        old_price = latest_prices.get(sku_no)
        new_price = min(amounts)
        elasticity = None
        if old_price not in (None, new_price) and before + after:
            elasticity = (
                (after - before)
                / (after + before)
                / ((new_price - old_price) / (new_price + old_price))
            )
        latest_prices[sku_no] = new_price
        yield 1, 7, sku_no, start, new_price, old_price, before, after, elasticity


def test_evicts_old_state_and_counts_rows_behind_watermark(spark, land, out):
    def process_batch(prices, sales):
        response_df = maintain_price_response(
            land("price_feed", prices), land("pos_lines", sales), out
        )
        return collect_sorted_rows(
            response_df, "start_date", "units_before", "units_after"
        )

    def read_join_state(side, column):
        reader = spark.read.format("statestore").option("joinSide", side)
        return collect_sorted_rows(
            reader.load(f"{out}/price_response/checkpoints/pairs").select(
                f"value.{column}"
            )
        )

    boundary_sales = [
        sale(20 + lag, 2**i, 40) for i, lag in enumerate([-15, -14, -1, 0, 13, 14])
    ]
    assert process_batch([price(20, 10, 19)], boundary_sales) == [
        (day(20), 2 + 4, 8 + 16)
    ]
    future_dated_sale = sale(3000, 1, 101)
    assert process_batch([price(100, 8, 99)], [sale(100, 1, 101), future_dated_sale])[
        1
    ] == (day(100), 0, 1)
    assert (
        read_join_state("left", "start_date")
        == read_join_state("right", "tran_date")
        == [(day(100),)]
    )

    actual = process_batch([price(34, 9, 102)], [sale(21, 64, 102), sale(101, 1, 102)])
    assert actual == [
        (day(20), 6, 24 + 64),
        (day(34), 8 + 16 + 64, 32),
        (day(100), 0, 2),
    ]
    streamed_dates = collect_sorted_rows(
        spark.read.parquet(f"{out}/price_response/pairs"), "tran_date"
    )
    assert streamed_dates == [(day(offset),) for offset in (6, 19, 20, 33, 100, 101)]


@pytest.mark.parametrize("lateness_days, stop", [(0, 5), (20, 3)])
def test_price_response_is_independent_of_allowed_lateness_and_restarts(
    land, out, lateness_days, stop
):
    rng = random.Random(stop)

    def generate_batch(make_row, values, loaded, num_rows):
        offsets = (
            loaded - rng.randrange(-5, rng.choice([30, 30, 90]))
            for _ in range(num_rows)
        )
        return [
            make_row(offset, rng.choice(values), loaded, rng.randrange(4))
            for offset in offsets
        ]

    price_batches = [
        generate_batch(price, [5, 8, 9.5], loaded, 20) for loaded in (30, 90, 60)
    ]
    sales_batches = [
        generate_batch(sale, [1, 1, 2], loaded, 150) for loaded in (30, 60, 90)
    ]
    run_stream = partial(maintain_price_response, out=out, lateness_days=lateness_days)
    with stopped_at(BatchLog, "add", call=stop, after=True):
        run_stream(
            land("price_feed", *price_batches[:2]),
            land("pos_lines", *sales_batches[:2]),
        )
    run_stream(land("price_feed", price_batches[2]), land("pos_lines"))
    actual = run_stream(land("price_feed"), land("pos_lines", sales_batches[2]))
    assert_same_rows(
        actual,
        list(reference_price_response(sum(price_batches, []), sum(sales_batches, []))),
    )
