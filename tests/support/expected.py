"""Expected results, computed from the SQL definitions in DuckDB or by brute force where there is no SQL."""

from functools import cached_property

import duckdb
import pyarrow as pa

from shelfsmith.queries import definitions
from shelfsmith.settings import FALL_WINTER
from shelfsmith.sources import schemas
from tests.support import brute_force


class ExpectedResults:
    """Compute expected query results without Spark. ``expected[name]`` returns an Arrow table."""

    def __init__(self, connection, season):
        self._db = connection
        self._season = season
        self._built = set()

    @classmethod
    def of_folder(cls, data_dir, loaded_before=None, season=FALL_WINTER):
        connection = duckdb.connect()
        for table, schema in schemas.WAREHOUSE_SCHEMAS.items():
            has_cutoff = loaded_before and "loaded_at" in schema
            where_clause = (
                f"WHERE loaded_at < DATE '{loaded_before}'" if has_cutoff else ""
            )
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet' {where_clause}"
            )
        if loaded_before:
            later_lines_sql = f"FROM '{data_dir}/pos_lines.parquet' WHERE tran_date >= DATE '{loaded_before}'"
            connection.sql(f"CREATE VIEW later_lines AS {later_lines_sql}")
        for table in schemas.LOOK_ALIKE_TABLES if season.look_alikes else ():
            season_sql = f"SELECT * EXCLUDE (season) FROM season_{table} WHERE season = '{season.name}'"
            connection.sql(f"CREATE OR REPLACE VIEW {table} AS {season_sql}")
        return cls(connection, season)

    def __getitem__(self, name):
        return self.sql(f"SELECT * FROM {name}", uses=[name])

    def sql(self, text, uses=()):
        """Run SQL over the source tables and the results named in ``uses``."""
        for name in uses:
            for step in [*definitions.resolve_dependencies(name), name]:
                if step not in self._built:
                    self._build(step)
                    self._built.add(step)
        return pa.table(self._db.sql(text).arrow())

    def _build(self, name):
        if name in definitions.names():
            self._db.sql(
                f"CREATE TABLE {name} AS {_substitute_season(definitions.read_definition(name), self._season)}"
            )
            return
        schema, build_rows = SEARCHES[name]
        self._db.sql(f"CREATE TABLE {name} ({schema})")
        if rows := list(build_rows(self)):
            arrow_table = pa.table(
                [list(column) for column in zip(*rows)], schemas.column_names(schema)
            )
            self._db.from_arrow(arrow_table).insert_into(name)

    def _runs(self, name):
        return brute_force.group_by_keys(
            self[name].to_pylist(), "store_id", "div_group"
        )

    @cached_property
    def _fits(self):
        return {
            (store_id, class_key, div_group): brute_force.find_best_window(
                grid, class_key
            )
            for (store_id, div_group), grid in self._runs(
                "imputed_class_prices"
            ).items()
            for class_key in {row["class_key"] for row in grid}
        }

    def _best_windows(self):
        for (store_id, class_key, div_group), fit in self._fits.items():
            week_start, week_end, coefficients = fit or (None, None, {})
            yield store_id, class_key, div_group, coefficients.get(
                class_key
            ), week_start, week_end

    def _pairs(self):
        for (store_id, div_group), classes in self._runs("class_price_screen").items():
            for row in classes:
                fit = self._fits.get((store_id, row["class_key"], div_group))
                for price_row in classes:
                    elasticity = (
                        (fit and fit[2][price_row["class_key"]])
                        if row["kept"] and price_row["kept"]
                        else 0.0
                    )
                    yield store_id, row["class_key"], price_row[
                        "class_key"
                    ], div_group, elasticity

    def _picks(self):
        factors = self._runs("class_pair_factors")
        for (store_id, div_group), candidates in self._runs("range_candidates").items():
            signs = {
                (f["class_key"], f["price_class"]): f["elasticity_sign"]
                for f in factors[store_id, div_group]
            }
            selected = brute_force.greedy_select(
                candidates, signs, candidates[0]["slots"]
            )
            for rank, (row, score) in enumerate(selected, start=1):
                yield store_id, row["product_id"], div_group, row[
                    "class_key"
                ], rank, score


def _substitute_season(definition, season):
    """Replace the fall/winter season codes and date ranges in a SQL definition with those of ``season``."""
    sales_range, supply_range = (
        f"BETWEEN DATE '{period.first}' AND DATE '{period.last}'"
        for period in (season.sales, season.supply)
    )
    replacements = {
        "season_code IN ('H7', 'F7')": f"season_code IN {season.codes}",
        "tran_date > DATE '2017-04-30' AND tran_date < DATE '2017-12-31'": f"tran_date {sales_range}",
        "year(week_end) = 2017": f"week_end {supply_range}",
        "year(receipt_date) = 2017": f"receipt_date {supply_range}",
    }
    for old, new in replacements.items() if season != FALL_WINTER else ():
        definition = definition.replace(old, new)
    return definition


SEARCHES = {
    "own_elasticity_best_window": (
        "store_id bigint, class_key text, div_group text, own_elasticity double, "
        "week_start int, week_end int",
        ExpectedResults._best_windows,
    ),
    "fit_elasticity_pairs": (
        "store_id bigint, class_key text, price_class text, div_group text, elasticity double",
        ExpectedResults._pairs,
    ),
    "greedy_range_choice": (
        "store_id bigint, product_id bigint, div_group text, class_key text, pick_rank int, log_score double",
        ExpectedResults._picks,
    ),
}
