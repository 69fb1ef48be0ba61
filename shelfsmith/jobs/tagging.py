"""Range history job that builds tagged member purchases from stock, receipts and POS lines."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsmith.concurrency import run_concurrently
from shelfsmith.jobs.upkeep import extend_dictionary
from shelfsmith.operators.ranges import store_ranges
from shelfsmith.plans.history import HistoryPlan
from shelfsmith.settings import DEFAULTS, Settings
from shelfsmith.sources.batch_log import BatchLog, validate_no_overlap
from shelfsmith.sources.files import read_or_create_table
from shelfsmith.sources.schemas import TAGGED_PURCHASES_SCHEMA
from shelfsmith.sources.warehouse import Warehouse

# Sentinel greater than any fiscal week.
MAX_WEEK = 999999


def tag_member_purchases(
    warehouse: Warehouse, out: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write every stage as a table under ``out`` and return the tagged purchases.

    Completed tables are reused, so an interrupted run resumes where it stopped. Use a new directory when
    settings change. For incremental loads, use ``append_tagged_purchases``, which keeps range ids stable.
    """
    spark = warehouse.spark
    plan = HistoryPlan(warehouse, settings)

    def read_or_create(table_name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return read_or_create_table(spark, f"{out}/{table_name}", build)

    plan.stock, plan.receipts = run_concurrently(
        spark,
        lambda: read_or_create("weekly_stock", lambda: plan.stock),
        lambda: read_or_create("weekly_receipts", lambda: plan.receipts),
    )
    plan.divisions = plan.stock.select("div_no").distinct()

    def build_range_tables() -> None:
        plan.fact = read_or_create("weekly_sku_fact", lambda: plan.fact)
        plan.ranges = read_or_create("store_ranges", lambda: store_ranges(plan.carried))
        plan.dictionary = read_or_create("range_dictionary", lambda: plan.dictionary)
        plan.tags = read_or_create("range_tags", lambda: plan.tags)

    _, plan.purchases = run_concurrently(
        spark,
        build_range_tables,
        lambda: read_or_create("member_purchases", lambda: plan.purchases),
    )
    return read_or_create("tagged_purchases", lambda: plan.tagged)


def append_tagged_purchases(
    warehouse: Warehouse,
    out: str,
    first_week: int,
    last_week: int,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Tag and append the purchases for the given fiscal weeks, and return the purchases from all runs.

    New ranges are appended to the dictionary with the next available ids, so existing tags stay valid.
    ``run_no`` is the run's sequence number. Reruns are idempotent and complete an interrupted run;
    runs with overlapping weeks are rejected.
    """
    if not 0 <= first_week <= last_week <= MAX_WEEK:
        raise ValueError(f"{first_week} to {last_week} is no span of fiscal weeks")
    batch_id = f"{first_week:06d}_{last_week:06d}"
    plan = HistoryPlan(warehouse, settings)
    log = BatchLog(warehouse.spark, f"{out}/growing_purchases", TAGGED_PURCHASES_SCHEMA)
    validate_no_overlap(batch_id, log.batches(), end_included=True)
    week_filter = F.col("fiscal_week").between(first_week, last_week)
    run_no = len(log.batches()) + 1

    def build_tagged_batch() -> DataFrame:
        plan.fact, plan.purchases = plan.fact.filter(
            week_filter
        ), plan.purchases.filter(week_filter)
        plan.dictionary = extend_dictionary(plan.ranges, out, batch_id)
        return plan.tagged.withColumn("run_no", F.lit(run_no))

    log.add(batch_id, build_tagged_batch)
    return log.read()


def read_range_tags(spark: SparkSession, out: str) -> DataFrame:
    """Read the range tags written by ``tag_member_purchases``."""
    return spark.read.parquet(f"{out}/range_tags")
