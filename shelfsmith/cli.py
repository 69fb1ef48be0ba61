"""Store range planning for retail chains."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from shelfsmith.functions.keys import format_group_name, parse_divisions
from shelfsmith.jobs import (
    elasticities,
    follow_up,
    range_planning,
    scoring,
    stock,
    tagging,
    upkeep,
    validation,
)
from shelfsmith.operators.ranges import store_ranges
from shelfsmith.plans.history import HistoryPlan
from shelfsmith.queries.catalog import QUERIES
from shelfsmith.session import build_session
from shelfsmith.settings import SEASONS, Settings
from shelfsmith.sources.files import write_table
from shelfsmith.sources.schemas import WAREHOUSE_SCHEMAS
from shelfsmith.sources.warehouse import Warehouse
from shelfsmith.streaming import overdue, sales, sku_histories, supply
from shelfsmith.streaming.loads import read_loads

# The streaming jobs and the tables whose loads each one reads.
STREAMS = {
    "units-sold": ["pos_lines"],
    "class-demand": ["pos_lines"],
    "tagged-lines": ["pos_lines"],
    "receipts": ["daily_receipts"],
    "latest-on-hand": ["weekly_stock"],
    "stocked-ranges": ["weekly_stock"],
    "stock-out-alerts": ["weekly_stock"],
    "first-sales": ["daily_receipts", "pos_lines"],
    "overdue-counts": ["weekly_stock"],
    "price-response": ["price_feed", "pos_lines"],
}


@dataclass(frozen=True)
class Commands:
    """One method per command. The first line of its docstring is the command's help."""

    spark: SparkSession
    warehouse: Warehouse
    out: str
    settings: Settings

    def validate(self) -> None:
        """Separate usable price and till rows from those that need attention."""
        validation.validate_price_feed(self.warehouse, self.out)
        validation.validate_pos_lines(self.warehouse, self.out).groupBy("status").sum(
            "line_count"
        ).show()

    def validate_events(self) -> None:
        """Type the attributes of the web store's events, and quarantine those that are not as declared."""
        events = validation.validate_web_events(self.warehouse, self.out, self.settings)
        events.groupBy("problem").count().show()

    def reconcile(self, table: str, delivery: str) -> None:
        """Compare a source table with a second delivery of it, and store the rows that differ."""
        second = Warehouse(self.spark, delivery)
        differences = validation.reconcile_deliveries(
            self.warehouse, second, table, self.out
        )
        differences.groupBy().sum("withdrawn", "added").show()

    def reconcile_prices(self, delivery: str) -> None:
        """Compare the prices with a second delivery by meaning, and list whose elasticities that outdates."""
        revisions = validation.reconcile_prices(
            self.warehouse, Warehouse(self.spark, delivery), self.out
        )
        validation.list_stale_prices(self.warehouse, self.out, revisions, self.settings)
        revisions.groupBy("outcome").count().show()

    def tag_purchases(self) -> None:
        """Reconstruct weekly ranges and tag member purchases with them."""
        tagging.tag_member_purchases(self.warehouse, self.out, self.settings)

    def append_purchases(self, first_week: int, last_week: int) -> None:
        """Tag the purchases of further fiscal weeks, keeping all tags that were handed out."""
        tagging.append_tagged_purchases(
            self.warehouse, self.out, first_week, last_week, self.settings
        )

    def export_elasticity_data(self, store: int | None) -> None:
        """Store and export weekly class demand beside prices."""
        elasticities.export_elasticity_data(
            self.warehouse, self.out, self.settings, store
        )

    def widen_elasticity_data(self, divisions: str | None) -> None:
        """Turn the exported elasticity data into one wide table per store and division group."""
        elasticities.widen_elasticity_data(
            self.spark, self.out, divisions, self.settings
        )

    def fit_elasticities(self, divisions: str | None) -> None:
        """Fit the stored elasticity data and export the class pairs."""
        elasticities.fit_elasticity_pairs(
            self.spark, self.out, self.settings, divisions
        )

    def export_store_products(self, store: int | None, replace: bool) -> None:
        """Store and export the products that stores sell or could introduce."""
        range_planning.export_store_products(
            self.warehouse, self.out, self.settings, store, replace
        )

    def optimize(self) -> None:
        """Choose ranges from the exported store products and class pairs."""
        range_planning.optimize_store_ranges(self.spark, self.out, self.settings)

    def score_store(self, store: int, divisions: str, unit: int) -> None:
        """Run every stage for one store."""
        scoring.score_store(
            self.warehouse,
            self.out,
            store,
            scoring.Request.parse(divisions, unit),
            self.settings,
        )

    def score_stores(
        self, divisions: list[str], unit: int, exclude: Sequence[int]
    ) -> None:
        """Score all listed stores that are not finished yet, for some division groups."""
        for group in divisions:
            scoring.score_stores(
                self.warehouse,
                self.out,
                scoring.Request.parse(group, unit),
                self.settings,
                exclude,
            )

    def score_chain(self) -> None:
        """Score every store and division group anew, and count what changed."""
        scoring.rescore_chain(self.warehouse, self.out, self.settings).groupBy(
            "change_type"
        ).count().show()

    def export_results(self) -> None:
        """Write the season's result files for buyers, without changing its decision table."""
        follow_up.export_results(self.warehouse, self.out, self.settings)

    def plan_transfers(self) -> None:
        """Plan the transfers, orders and clearances that carry out the season's stored decisions."""
        decisions = range_planning.season_table(
            self.spark, self.out, self.settings
        ).read_existing()
        follow_up.plan_transfers(self.warehouse, self.out, decisions, self.settings)

    def assess_delisting(self) -> None:
        """Show the members and margin that hang on the products that the stored decisions drop."""
        decisions = range_planning.season_table(
            self.spark, self.out, self.settings
        ).read_existing()
        follow_up.assess_delisting(self.warehouse, self.out, decisions, self.settings)

    def balance_ledger(self) -> None:
        """Balance all stock counts against receipts and sales, and store what stays unexplained."""
        stock.balance_ledger(self.warehouse, self.out)

    def backtest(self, day: date) -> None:
        """Decide with what was known before DAY, and compare with the sales since."""
        outcomes = follow_up.backtest(self.warehouse, day, self.settings)
        outcomes.write.parquet(f"{self.out}/backtest_{self.settings.season.name}_{day}")

    def merge_load(self, start: date, end: date) -> None:
        """Merge the rows loaded from START until before END into the weekly sku fact."""
        upkeep.merge_into_fact(self.warehouse, self.out, start, end, self.settings)

    def extend_dictionary(self, batch: str) -> None:
        """Number the unseen ranges of the fact that merge-load maintains."""
        plan = HistoryPlan(self.warehouse, self.settings)
        plan.fact = upkeep.fact_table(self.spark, self.out).read_existing()
        upkeep.extend_dictionary(store_ranges(plan.carried), self.out, batch)

    def upsert_prices(self) -> None:
        """Bring the table of current prices up to date with the feed."""
        upkeep.backfill_prices(self.warehouse, self.out)

    def stream(self, job: str, landing: list[str]) -> None:
        """Process the loads that have landed since a streaming job last ran."""
        if len(landing) != len(STREAMS[job]):
            raise ValueError(
                f"{job} needs one landing folder for each of {', '.join(STREAMS[job])}"
            )
        rows, *more = (
            read_loads(self.spark, *source) for source in zip(STREAMS[job], landing)
        )
        warehouse, out = self.warehouse, self.out
        match job:
            case "units-sold":
                sales.maintain_units_sold(rows, out, self.settings)
            case "class-demand":
                sales.maintain_class_demand(rows, warehouse, out, self.settings)
            case "tagged-lines":
                sales.append_tagged_lines(
                    rows,
                    warehouse,
                    tagging.read_range_tags(self.spark, out),
                    out,
                    self.settings,
                )
            case "receipts":
                supply.append_distinct_receipts(rows, warehouse, out)
            case "latest-on-hand":
                supply.maintain_latest_on_hand(rows, out)
            case "stocked-ranges":
                supply.maintain_stocked_ranges(rows, warehouse, out)
            case "stock-out-alerts":
                sku_histories.maintain_stock_out_alerts(rows, out)
            case "first-sales":
                sku_histories.maintain_first_sales(rows, *more, out, self.settings)
            case "overdue-counts":
                overdue.maintain_overdue_counts(rows, out).filter(
                    "closed_on IS NULL"
                ).show()
            case "price-response":
                response = sales.maintain_price_response(
                    rows, *more, out, self.settings
                )
                write_table(response, f"{out}/price_response_report", replace=True)

    def query(self, name: str) -> None:
        """Write a ready-made query, which uses the default settings, to the new table OUT/NAME."""
        if self.settings != Settings():
            raise ValueError("ready-made queries take neither --season nor --settings")
        QUERIES[name](self.spark, self.warehouse.folder).write.parquet(
            f"{self.out}/{name}"
        )


def division_list(text: str) -> str:
    """A checked division list in its canonical order."""
    return format_group_name(parse_divisions(text))


def spark_setting(text: str) -> tuple[str, str]:
    """The two halves of ``KEY=VALUE``."""
    key, value = text.split("=", 1)
    return key, value


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(prog="shelfsmith", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="folder of the source tables"
    )
    parser.add_argument(
        "--out", required=True, help="folder under which the jobs write"
    )
    parser.add_argument("--season", choices=SEASONS, default="fw")
    parser.add_argument(
        "--settings", type=Path, help="TOML file that overrides business rules"
    )
    parser.add_argument(
        "--conf", type=spark_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        method: Callable[..., None], arguments: dict[str, dict] | None = None
    ) -> None:
        command = commands.add_parser(
            method.__name__.replace("_", "-"), help=method.__doc__
        )
        command.set_defaults(method=method)
        for name, options in (arguments or {}).items():
            command.add_argument(name, **options)

    store = {"type": scoring.parse_store}
    day = {"type": date.fromisoformat}
    divisions = {
        "type": division_list,
        "help": "divisions modelled together, such as 41_43",
    }
    unit = {"type": int, "help": "business unit that labels the result"}
    exclude = {**store, "nargs": "*", "default": scoring.EXCLUDED_STORES}
    landing = {
        "nargs": "+",
        "help": "folder in which loads land, one for each table that the job reads",
    }
    delivery = {"help": "a second warehouse"}
    add(Commands.validate)
    add(Commands.validate_events)
    add(
        Commands.reconcile,
        {"table": {"choices": WAREHOUSE_SCHEMAS}, "delivery": delivery},
    )
    add(Commands.reconcile_prices, {"delivery": delivery})
    add(Commands.tag_purchases)
    add(
        Commands.append_purchases,
        {"first_week": {"type": int}, "last_week": {"type": int}},
    )
    add(Commands.export_elasticity_data, {"--store": store})
    add(Commands.widen_elasticity_data, {"--divisions": divisions})
    add(Commands.fit_elasticities, {"--divisions": divisions})
    add(
        Commands.export_store_products,
        {"--store": store, "--replace": {"action": "store_true"}},
    )
    add(Commands.optimize)
    add(Commands.score_store, {"store": store, "divisions": divisions, "unit": unit})
    add(
        Commands.score_stores,
        {"divisions": {**divisions, "nargs": "+"}, "unit": unit, "--exclude": exclude},
    )
    add(Commands.score_chain)
    add(Commands.export_results)
    add(Commands.plan_transfers)
    add(Commands.assess_delisting)
    add(Commands.balance_ledger)
    add(Commands.backtest, {"day": day})
    add(Commands.merge_load, {"start": day, "end": day})
    add(
        Commands.extend_dictionary, {"batch": {"help": "a new name for this extension"}}
    )
    add(Commands.upsert_prices)
    add(Commands.stream, {"job": {"choices": STREAMS}, "landing": landing})
    add(
        Commands.query,
        {"name": {"choices": QUERIES, "metavar": "NAME", "help": ", ".join(QUERIES)}},
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Check the arguments, start Spark and run one command."""
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    overrides = arguments.pop("settings")
    season = SEASONS[arguments.pop("season")]
    try:
        settings = Settings.from_toml(
            overrides.read_text("utf-8") if overrides else "", season
        )
    except (OSError, ValueError) as problem:
        parser.error(f"argument --settings: {problem}")
    spark = build_session(conf=dict(arguments.pop("conf")))
    commands = Commands(
        spark,
        Warehouse(spark, arguments.pop("warehouse")),
        arguments.pop("out"),
        settings,
    )
    arguments.pop("method")(commands, **arguments)
