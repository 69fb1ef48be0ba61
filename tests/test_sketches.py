import bisect

import pytest

from shelfsmith.operators import sketches
from shelfsmith.queries import candidates, trade
from tests.support.compare import collect_sorted_rows
from tests.support.expected import ExpectedResults
from tests.support.tables import table


@pytest.fixture(scope="module")
def folder(data_dir):
    """Return the path to the largest sample, whose groups are too large for the sketches to be exact."""
    return f"{data_dir}/sf0.1"


def assert_close_counts(actual_rows, expected_rows, estimates):
    assert [row[:-estimates] for row in actual_rows] == [
        row[:-estimates] for row in expected_rows
    ]
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row[-estimates:] == pytest.approx(
            expected_row[-estimates:], rel=0.04, abs=1
        )


def test_approx_pool_buyers_within_tolerance(spark, folder):
    exact = ExpectedResults.of_folder(folder)["pool_purchases_elsewhere"]
    expected_rows = collect_sorted_rows(
        exact, "store_id", "product_id", "units", "buyers"
    )
    assert_close_counts(
        collect_sorted_rows(candidates.approx_pool_buyers(spark, folder)),
        expected_rows,
        estimates=1,
    )


def test_approx_weekly_and_cumulative_class_buyers_within_tolerance(spark, folder):
    exact = ExpectedResults.of_folder(folder).sql(
        """
        WITH visits AS (
            SELECT DISTINCT div_no, line_no, class_no, fiscal_week, member_id,
                   min(fiscal_week) OVER (PARTITION BY div_no, line_no, class_no, member_id) AS first_week
            FROM retail_sales JOIN products USING (product_id)
            WHERE units > 0 AND member_id IS NOT NULL AND fiscal_week IS NOT NULL
        )
        SELECT div_no, line_no, class_no, fiscal_week, count(*) AS week_buyers,
               sum(count(*) FILTER (fiscal_week = first_week))
                   OVER (PARTITION BY div_no, line_no, class_no ORDER BY fiscal_week)::BIGINT AS to_date
        FROM visits GROUP BY div_no, line_no, class_no, fiscal_week
        """,
        uses=["retail_sales"],
    )
    assert_close_counts(
        collect_sorted_rows(trade.approx_class_buyers(spark, folder)),
        collect_sorted_rows(exact),
        estimates=2,
    )


def test_repeat_buyer_is_counted_once_across_week_range(spark):
    visits = [(1, 1), (2, 2), (2, 2), (3, 2), (3, 3), (4, 4)]
    lines_df = table(
        spark,
        "pos_lines",
        *({"fiscal_week": week, "member_id": member} for week, member in visits),
    )
    weekly_sketches_df = sketches.build_class_buyer_sketches(
        lines_df, table(spark, "products", {})
    )
    assert collect_sorted_rows(
        sketches.estimate_buyers_between(weekly_sketches_df, 2, 3), "buyers"
    ) == [(2,)]


def test_price_share_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    exact = ExpectedResults.of_folder(folder).sql("""
        SELECT p.div_no, line_no, class_no, sold_status, count(*), list_sort(list(unit_price / list_price))
        FROM pos_lines JOIN products p USING (product_id)
        WHERE chain_code = 'S' AND tran_type = 'S' AND units > 0 AND unit_price IS NOT NULL AND list_price > 0
        GROUP BY ALL
        """)
    actual_rows = collect_sorted_rows(trade.approx_price_share_quantiles(spark, folder))
    for row, (*group, shares) in zip(
        actual_rows, collect_sorted_rows(exact), strict=True
    ):
        assert list(row[:5]) == group
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[5:]):
            min_rank = bisect.bisect_left(shares, estimate) + 1
            max_rank = bisect.bisect_right(shares, estimate)
            tolerance = 0.002 * len(shares) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(shares)
                <= max_rank + tolerance
            )
