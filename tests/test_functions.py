from datetime import date, timedelta

import pytest

from shelfsmith.functions import calendar, keys
from shelfsmith.functions.stock import status_totals
from shelfsmith.operators.masters import product_seasons
from shelfsmith.settings import Period
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import create_df, table


def test_calendar_weeks_start_on_sunday(spark):
    days = [date(2015, 12, 20) + timedelta(offset) for offset in range(3000)]
    weeks = create_df(spark, "day date", zip(days)).withColumn(
        "week", calendar.calendar_week("day")
    )
    assert_same_rows(weeks, [(day, int(day.strftime("%Y%U"))) for day in days])


def test_period_bounds_are_inclusive(spark):
    days = create_df(
        spark, "day date", [(date(2017, 1, day),) for day in range(1, 5)] + [(None,)]
    )
    assert (
        days.filter(
            calendar.is_in_period("day", Period(date(2017, 1, 2), date(2017, 1, 3)))
        ).count()
        == 2
    )
    assert (
        days.filter(calendar.is_in_period("day", Period(date(2017, 1, 2)))).count() == 3
    )


def test_sku_split_is_exact_for_large_and_negative_ids(spark):
    skus = [7001, 999, 0, -1, -1000, 2**62 + 999]
    sku_parts = create_df(spark, "sku_id bigint", zip(skus)).select(
        keys.product_id_from_sku(), keys.sku_number()
    )
    assert_same_rows(sku_parts, [divmod(sku, 1000) for sku in skus])


def test_parse_id_accepts_only_canonical_integer_strings(spark):
    refs = create_df(
        spark,
        "ref string",
        zip(["7", "07", "7 ", "+7", "7.0", "TBD", "", None, "9" * 24]),
    )
    assert collect_sorted_rows(refs.filter(keys.parse_id("ref").isNotNull())) == [
        ("7",)
    ]


def test_composite_key_is_null_if_any_component_is_null(spark):
    products = table(
        spark, "products", {}, {"class_no": None, "season_code": ""}, {"div_no": None}
    )
    assert_same_rows(
        products.select(
            keys.class_key(),
            keys.line_path(),
            keys.product_label(),
            keys.division_group([(43, 41)]),
        ),
        [
            ("104_41_1_2", "41_1", "41-7-F7", "41_43"),
            (None, "41_1", "41-7-", "41_43"),
            (None,) * 4,
        ],
    )


@pytest.mark.parametrize(
    "text", ["", "41_", "_41", "41,43", "41_41", "4 1", "-3", "٤١", "41\n", 41]
)
def test_rejects_malformed_division_lists(text):
    with pytest.raises(ValueError):
        keys.parse_divisions(text)


def test_season_codes(spark):
    cases = [
        ("F7", "fall", 2017, "current"),
        ("H6", "winter", 2016, "aged"),
        ("C10", "basic", 2019, "current"),
        ("C3", "basic", 2012, "aged"),
        ("C2", "basic", 0, "aged"),
        ("U1", "summer", 0, "aged"),
        ("S8\n", "spring", 0, "aged"),
        ("F7 ", "fall", 0, "aged"),
        ("", "NA", 0, "aged"),
        ("f7", "special", 0, "special"),
        (None, "special", 0, "special"),
    ]
    products = table(spark, "products", *({"season_code": case[0]} for case in cases))
    assert_same_rows(product_seasons(products, 2017).drop("product_id"), cases)


def test_stock_statuses(spark):
    codes = [
        ("H", "A"),
        ("H", ""),
        ("H", None),
        ("H", "R"),
        ("H", "D"),
        ("h", "A"),
        ("I", None),
        ("O", None),
    ]
    rows = [
        {"stock_type": stock_type, "stock_subtype": subtype, "units": 2**bit}
        for bit, (stock_type, subtype) in enumerate(codes)
    ]
    stock = table(spark, "weekly_stock", *rows, {"store_id": 2, "units": None})
    assert_same_rows(
        stock.groupBy("store_id").agg(*status_totals()),
        [(1, 3, 16, 64, 128), (2, None, 0, 0, 0)],
    )
