import random
from collections import defaultdict
from datetime import date, timedelta

from shelfsmith.operators.markdowns import LEVELS, HIERARCHY_COLS, roll_up_markdowns
from shelfsmith.operators.spells import sessionize_purchases
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import table


def day(offset):
    return date(2017, 10, 20) + timedelta(offset)


def test_sessions_split_on_gaps_over_28_days_across_dst_changes(spark, configure):
    configure({"spark.sql.session.timeZone": "America/Chicago"})
    visits = [(0, 1, 0.1), (0, 1, 0.1), (0, 2, None), (28, 1, 0.1), (57, 3, None)]
    visits += [(130, 1, 5.0), (159, 1, 6.0)]
    lines = [
        {"tran_date": day(offset), "store_id": store, "net_amt": net_amt}
        for offset, store, net_amt in visits
    ]
    non_extending_lines = [
        {"units": 0},
        {"tran_type": "R"},
        {"member_id": None},
        {"member_id": 2},
    ]
    lines += [line | {"tran_date": day(40)} for line in non_extending_lines]
    actual_df = sessionize_purchases(table(spark, "pos_lines", *lines))
    expected_rows = [
        (1, 1, day(0), day(28), None, 2, 2, 4, 0.3),
        (1, 2, day(57), day(57), 29, 1, 1, 1, 0.0),
        (1, 3, day(130), day(130), 73, 1, 1, 1, 5.0),
        (1, 4, day(159), day(159), 29, 1, 1, 1, 6.0),
        (2, 1, day(40), day(40), None, 1, 1, 1, 0.0),
    ]
    assert_same_rows(actual_df, expected_rows)


def reference_spells(visits):
    """Sessionize one member's (day offset, store, units) visits with a sequential scan."""
    sessions = []
    for visit in sorted(visits):
        if not sessions or visit[0] - sessions[-1][-1][0] > 28:
            sessions.append([])
        sessions[-1].append(visit)
    for session_no, (prev_session, session) in enumerate(
        zip([None, *sessions], sessions), start=1
    ):
        days, stores, units = zip(*session)
        gap_days = prev_session and days[0] - prev_session[-1][0]
        yield session_no, day(days[0]), day(days[-1]), gap_days, len(set(days)), len(
            set(stores)
        ), sum(units), 0.0


def test_sessions_match_reference_with_skewed_member(spark):
    rng = random.Random(1)
    visits_by_member = defaultdict(list)
    for i in range(900):
        member = rng.randrange(1, 60) if i % 3 else 0
        visits_by_member[member].append(
            (rng.randrange(300), rng.randrange(9), rng.randrange(1, 4))
        )
    lines = [
        {
            "member_id": member,
            "tran_date": day(offset),
            "store_id": store,
            "units": units,
        }
        for member, visits in visits_by_member.items()
        for offset, store, units in visits
    ]
    expected_rows = [
        (member, *session)
        for member, visits in visits_by_member.items()
        for session in reference_spells(visits)
    ]
    assert_same_rows(
        sessionize_purchases(table(spark, "pos_lines", *lines)), expected_rows
    )


def test_rollup_aggregates_each_line_at_every_hierarchy_level(spark):
    rng = random.Random(2)
    groups = defaultdict(list)
    lines = []
    hierarchy_paths = {
        product: (*rng.choices([1, 2, None], k=4), product) for product in range(25)
    }
    for _ in range(300):
        product, status, net_amt = (
            rng.choice([*range(28), None]),
            rng.choice("RPCx"),
            rng.randrange(80) / 4,
        )
        lines.append(
            {
                "product_id": product,
                "sold_status": status,
                "gross_amt": 16.0,
                "net_amt": net_amt,
            }
        )
        path = hierarchy_paths.get(product, (*[None] * 4, product))
        for depth, level in enumerate(LEVELS):
            groups[level, *path[:depth], *[None] * (5 - depth)].append(
                (status, 16 - net_amt)
            )

    def compute_totals(sales):
        markdowns = [
            sum(amount for status, amount in sales if status in statuses)
            for statuses in ("RPCx", "P", "C")
        ]
        return (
            len(sales),
            16.0 * len(sales),
            *map(float, markdowns),
            markdowns[0] / (16 * len(sales)),
        )

    products_df = table(
        spark,
        "products",
        *(dict(zip(HIERARCHY_COLS, path)) for path in hierarchy_paths.values()),
    )
    actual_df = roll_up_markdowns(table(spark, "pos_lines", *lines), products_df)
    assert_same_rows(
        actual_df,
        [(*group_key, *compute_totals(sales)) for group_key, sales in groups.items()],
    )


def test_rollup_distinguishes_null_hierarchy_keys_from_subtotals(spark):
    sales = [
        (7, "P", 20.0, 15.0),
        (7, "R", 20.0, 19.0),
        (8, "C", 10.0, 4.0),
        (99, "P", 0.0, 2.0),
    ]
    sales += [(7, "P", 9.0, None)]
    lines = [
        dict(zip(("product_id", "sold_status", "gross_amt", "net_amt"), sale))
        for sale in sales
    ]
    products_df = table(spark, "products", {}, {"product_id": 8, "class_no": None})
    actual_rows = collect_sorted_rows(
        roll_up_markdowns(table(spark, "pos_lines", *lines), products_df)
    )

    assert all(
        sum(row[6] for row in actual_rows if row[0] == level) == 4 for level in LEVELS
    )
    assert [row for row in actual_rows if row[1:6] == (104, 41, 1, None, None)] == [
        ("class", 104, 41, 1, None, None, 1, 10.0, 6.0, 0.0, 6.0, 0.6),
        ("line", 104, 41, 1, None, None, 3, 50.0, 12.0, 5.0, 6.0, 0.24),
    ]
    assert ("chain", *[None] * 5, 4, 50.0, 10.0, 3.0, 6.0, 0.2) in actual_rows
    assert ("product", *[None] * 4, 99, 1, 0.0, -2.0, -2.0, 0.0, None) in actual_rows


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, "pos_lines")
    assert roll_up_markdowns(empty_df, table(spark, "products", {})).collect() == []
    assert sessionize_purchases(empty_df).collect() == []
