"""Synthetic test data: hand-written rows and a deliberately corrupted copy of a sample dataset."""

from datetime import date, datetime

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfsmith.sources import schemas

DEFAULT_LOADED_AT = datetime(2017, 6, 6)
# Default column values for test rows, chosen to pass every filter. Tests override them as needed.
DEFAULT_ROWS = {
    "pos_lines": dict(
        ticket_id=1,
        store_id=1,
        ringing_store_id=1,
        member_id=1,
        tran_date=date(2017, 6, 5),
        fiscal_week=201719,
        chain_code="S",
        format_code="A",
        tran_type="S",
        product_id=7,
        sku_id=7001,
        div_no=41,
        sold_status="R",
        units=1,
        unit_price=10.0,
        loaded_at=DEFAULT_LOADED_AT,
    ),
    "weekly_stock": dict(
        sku_id=7001,
        store_id=1,
        fiscal_week=201719,
        week_end=date(2017, 6, 10),
        stock_type="H",
        stock_subtype="A",
        units=1,
        loaded_at=DEFAULT_LOADED_AT,
    ),
    "daily_receipts": dict(
        sku_id=7001,
        store_id=1,
        receipt_date=date(2017, 6, 5),
        week_end=date(2017, 6, 10),
        units=1,
        cost_amt=4.0,
        loaded_at=DEFAULT_LOADED_AT,
    ),
    "price_feed": dict(
        store_nbr="1",
        div_nbr="41",
        item_nbr="5",
        sku_nbr="1",
        product_nbr="7",
        start_date="2017-06-05",
        price="9.99",
        loaded_at=DEFAULT_LOADED_AT,
    ),
    "products": dict(
        product_id=7,
        bu_no=104,
        bu_name="APPAREL",
        div_no=41,
        line_no=1,
        class_no=2,
        season_code="F7",
        list_price=20.0,
        unit_cost=4.0,
    ),
    "product_attrs": dict(
        product_ref="7",
        div_no=41,
        line_no=1,
        class_no=2,
        product_type="Top",
        attr_type="Slim",
    ),
    "sku_hier": dict(
        sku_id=7001, chain_code="S", group_no=803, div_no=41, line_no=1, class_no=2
    ),
    "fiscal_calendar": dict(cal_date=date(2017, 6, 5), fiscal_year=2017, week_no=19),
}


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def table(spark, name, *rows):
    """Create a source table DataFrame from tuples, or from dicts that override the table's default row."""
    defaults = DEFAULT_ROWS.get(name, {})
    return create_df(
        spark,
        schemas.WAREHOUSE_SCHEMAS[name],
        [defaults | row if isinstance(row, dict) else row for row in rows],
    )


def _corrupt_column_sql(num_buckets, column, *values, together_with=None):
    bucket_expr = (
        f"hash(file_row_number || '{together_with or column}') % {num_buckets}"
    )
    when_clauses = " ".join(
        f"WHEN {index} THEN {value}" for index, value in enumerate(values)
    )
    return f"CASE {bucket_expr} {when_clauses} ELSE {column} END AS {column}"


_HOT_SKU = """(SELECT sku_id FROM pos_lines JOIN products USING (product_id)
               WHERE season_code = 'F7' AND bu_no = 104 AND sku_id IS NOT NULL
               GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""
_EDGE_CASE_PROPS = [
    "",
    "{",
    "{k: 1}",
    '{"k": 1, "k": 2}',
    "[1]",
    "7",
    "null",
    "{}",
    '{"k": null}',
    '{"k": "12"}',
    '{"k": 1.5}',
    '{"k": 9223372036854775808}',
    '{"k": [1]}',
    '{"K": 1}',
    '{"k": 1} and more',
    '{"coupon": {"code": "é"}, "gift": true, "k": -3}',
]
_CORRUPTIONS = {
    "pos_lines": [
        _corrupt_column_sql(3, "sku_id", _HOT_SKU),
        _corrupt_column_sql(
            3, "product_id", f"{_HOT_SKU} // 1000", together_with="sku_id"
        ),
        _corrupt_column_sql(
            3, "member_id", "(SELECT min(member_id) FROM store_members)"
        ),
        _corrupt_column_sql(90, "units", "NULL", "0", "-3"),
        _corrupt_column_sql(
            900,
            "tran_date",
            "DATE '2017-01-01'",
            "DATE '2017-04-30'",
            "DATE '2025-01-01'",
        ),
        *(
            _corrupt_column_sql(60, name, "NULL")
            for name in ("fiscal_week", "ringing_store_id", "unit_price", "div_no")
        ),
    ],
    "weekly_stock": [
        _corrupt_column_sql(3, "store_id", "(SELECT min(store_id) FROM stores)"),
        _corrupt_column_sql(900, "sku_id", "17", "-1500"),
        _corrupt_column_sql(40, "units", "NULL", "-9"),
        _corrupt_column_sql(60, "stock_subtype", "NULL", "''"),
    ],
    "daily_receipts": [
        *(
            _corrupt_column_sql(25, name, "NULL")
            for name in ("units", "cost_amt", "week_end")
        ),
        _corrupt_column_sql(200, "receipt_date", "DATE '2025-01-01'"),
    ],
    "price_feed": [
        _corrupt_column_sql(
            300,
            "price",
            "'1e2'",
            "'5.'",
            "'+5'",
            "'5' || chr(10)",
            "chr(9) || '5'",
            "' 7 '",
        ),
        _corrupt_column_sql(
            300,
            "start_date",
            "'2017-6-5'",
            "'2017-06-05T1'",
            "'0000-01-01'",
            "'1500-01-01'",
        ),
        _corrupt_column_sql(300, "div_nbr", "'٤١'", "'4294967337'", "NULL"),
    ],
    "products": [
        _corrupt_column_sql(
            25,
            "description",
            "''",
            "'null'",
            "' a,\"b\"\\ '",
            "'two' || chr(13) || chr(10) || 'lines'",
        ),
        _corrupt_column_sql(
            80, "season_code", "'F7' || chr(10)", "'F,7'", "'F😀'", "'Fｆ'"
        ),
        *(
            _corrupt_column_sql(50, name, "NULL")
            for name in ("div_no", "class_no", "list_price", "unit_cost")
        ),
    ],
    "product_attrs": [
        _corrupt_column_sql(
            60, "product_ref", "'0' || product_ref", "product_ref || ' '"
        ),
        _corrupt_column_sql(40, "attr_type", "NULL", "''", "'prd:'"),
    ],
    "sku_hier": [
        _corrupt_column_sql(50, name, "NULL")
        for name in ("div_no", "line_no", "business_no")
    ],
    "similar_members": [
        _corrupt_column_sql(
            30, "similar_member_id", "(SELECT min(member_id) FROM store_members)"
        ),
        _corrupt_column_sql(
            30, "member_id", "(SELECT min(member_id) FROM store_members)"
        ),
        _corrupt_column_sql(20, "avg_distance", "NULL"),
    ],
    "similar_stores": [
        _corrupt_column_sql(12, "member_count", "NULL", "0"),
        _corrupt_column_sql(25, "similar_store_id", "77"),
    ],
    "events": [
        _corrupt_column_sql(
            100, "props", "NULL", *(f"'{text}'" for text in _EDGE_CASE_PROPS)
        ),
        *(_corrupt_column_sql(40, name, "NULL") for name in ("event_type", "ts")),
    ],
}
_NEAR_DUPLICATE_STORE = """SELECT * REPLACE (78 AS store_id) FROM stock
    WHERE store_id = (SELECT max(store_id) FROM stores WHERE store_id <> 9300) AND sku_id // 1000 % 7 <> 0"""


def write_corrupted_copy(source_dir, target_dir):
    """Copy a warehouse, injecting synthetic hot keys, nulls, malformed strings and duplicate rows."""
    db = duckdb.connect()
    for name in schemas.WAREHOUSE_SCHEMAS:
        db.sql(
            f"CREATE VIEW {name} AS FROM read_parquet('{source_dir}/{name}.parquet', file_row_number = true)"
        )
    for name in schemas.WAREHOUSE_SCHEMAS:
        query = f"SELECT * EXCLUDE (file_row_number) FROM {name}"
        if name in _CORRUPTIONS:
            corrupted_sql = query.replace(
                "FROM", f"REPLACE ({', '.join(_CORRUPTIONS[name])}) FROM"
            )
            # The product master has one row per product; the other tables may contain duplicates.
            duplicates_sql = (
                ""
                if name == "products"
                else f"UNION ALL {query} WHERE file_row_number % 9 = 0"
            )
            query = f"{corrupted_sql} {duplicates_sql}"
        if name == "weekly_stock":
            query = (
                f"WITH stock AS ({query}) FROM stock UNION ALL {_NEAR_DUPLICATE_STORE}"
            )
        db.sql(f"COPY ({query}) TO '{target_dir}/{name}.parquet'")
