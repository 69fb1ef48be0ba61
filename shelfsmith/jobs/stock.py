"""Jobs that reconcile store inventory."""

from pyspark.sql import DataFrame

from shelfsmith.operators.stock_flow import build_stock_ledger
from shelfsmith.sources.files import write_table
from shelfsmith.sources.warehouse import Warehouse

_LEDGER_SOURCES = ("weekly_stock", "daily_receipts", "pos_lines", "products")


def balance_ledger(warehouse: Warehouse, out: str) -> DataFrame:
    """Overwrite and return ``stock_ledger``. All weeks are recomputed, as late-arriving rows can affect any.

    Source schemas are validated first: a missing column would read as null and report its units as lost.
    """
    for table_name in _LEDGER_SOURCES:
        warehouse.check_schema(table_name)
    ledger_df = build_stock_ledger(
        *(warehouse[table_name] for table_name in _LEDGER_SOURCES)
    )
    return write_table(ledger_df, f"{out}/stock_ledger", replace=True)
