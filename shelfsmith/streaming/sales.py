"""Incremental tables built from point-of-sale lines. Each job processes new input and returns its table."""

from functools import partial

from pyspark.sql import DataFrame

from shelfsmith.operators import demand, purchases, weekly_fact
from shelfsmith.operators.joins import add_up
from shelfsmith.operators.price_response import (
    daily_units,
    compute_price_response,
    price_starts,
)
from shelfsmith.operators.prices import STORE_SKU_KEYS
from shelfsmith.settings import DEFAULTS, Settings
from shelfsmith.sources.batch_log import BatchLog
from shelfsmith.sources.stored_table import PartitionedTable
from shelfsmith.sources.warehouse import Warehouse
from shelfsmith.sources.workspace import temporarily
from shelfsmith.streaming.interval_join import StreamSource, IntervalJoin
from shelfsmith.streaming.loads import for_each_load

UNITS_SOLD_SCHEMA = "store_id bigint, fiscal_week int, sku_id bigint, line_count bigint, sold_units bigint"
CLASS_DEMAND_SCHEMA = """
    store_id bigint, bu_no int, div_no int, line_no int, class_no int, cal_week int, units bigint,
    log_units double"""
TAGGED_LINES_SCHEMA = """
    ticket_id bigint, member_id bigint, store_id bigint, fiscal_week int, product_id bigint, sku_id bigint,
    units bigint, product_type string, type_tag string"""


def maintain_units_sold(
    lines: DataFrame, out: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain weekly line counts and units per store and SKU. Late lines update their week, however old."""
    table = PartitionedTable(lines.sparkSession, f"{out}/units_sold", UNITS_SOLD_SCHEMA)
    sum_measures = partial(add_up, measures=["line_count", "sold_units"])

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        table.merge(
            batch_id,
            weekly_fact.aggregate_weekly_units_sold(batch_df, settings),
            sum_measures,
        )

    for_each_load(lines, f"{out}/checkpoints/units_sold", process_batch)
    return table.read()


def maintain_class_demand(
    lines: DataFrame, warehouse: Warehouse, out: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain each store's weekly class demand, pooled across similar stores."""
    table = PartitionedTable(
        lines.sparkSession, f"{out}/class_demand", CLASS_DEMAND_SCHEMA, "cal_week"
    )
    products = warehouse["products"]
    similar_stores = warehouse["similar_stores"]

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        table.merge(
            batch_id,
            demand.class_week_demand(batch_df, products, similar_stores, settings),
            demand.total_demand,
        )

    for_each_load(lines, f"{out}/checkpoints/class_demand", process_batch)
    return table.read()


def append_tagged_lines(
    lines: DataFrame,
    warehouse: Warehouse,
    tags: DataFrame,
    out: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append member lines, tagged with the product range they were bought from using the stored ``tags``."""
    table = BatchLog(lines.sparkSession, f"{out}/tagged_lines", TAGGED_LINES_SCHEMA)
    master_tables = warehouse["products"], warehouse["product_attrs"]

    with temporarily(
        purchases.product_shelves(*master_tables), "product_shelves"
    ) as product_shelves:

        def process_batch(batch_df: DataFrame, batch_id: str) -> None:
            table.add(
                batch_id,
                partial(purchases.tag_lines, batch_df, product_shelves, tags, settings),
            )

        for_each_load(lines, f"{out}/checkpoints/tagged_lines", process_batch)
    return table.read()


def maintain_price_response(
    price_rows: DataFrame,
    lines: DataFrame,
    out: str,
    settings: Settings = DEFAULTS,
    days: int = 14,
    lateness_days: int = 7,
) -> DataFrame:
    """Process both streams and return ``compute_price_response`` for ``days`` before and after a price starts.

    Streaming state holds only recent weeks, but rows more than ``lateness_days`` late are still included.
    Do not change ``days`` or ``lateness_days`` for an existing ``price_response`` directory.
    """
    price_source = StreamSource("price_starts", price_rows, price_starts, "start_date")
    sales_source = StreamSource(
        "daily_units", lines, partial(daily_units, settings=settings), "tran_date"
    )
    join = IntervalJoin(
        price_source,
        sales_source,
        STORE_SKU_KEYS,
        -days,
        days - 1,
        f"{out}/price_response",
        lateness_days,
    )
    join.catch_up()
    return compute_price_response(join.log(price_source).read(), join.pairs())
