"""Declared schemas for the warehouse tables and the intermediate files passed between jobs."""

WAREHOUSE_SCHEMAS = {
    "pos_lines": """
        ticket_id bigint, store_id bigint, ringing_store_id bigint, member_id bigint, tran_date date,
        fiscal_week int, chain_code string, format_code string, tran_type string, product_id bigint,
        sku_id bigint, div_no int, sold_status string, units bigint, unit_price double, gross_amt double,
        net_amt double, margin_amt double, earn_amt double, burn_amt double, loaded_at timestamp_ntz""",
    "weekly_stock": """
        sku_id bigint, store_id bigint, fiscal_week int, week_end date, stock_type string,
        stock_subtype string, units bigint, loaded_at timestamp_ntz""",
    "daily_receipts": """
        sku_id bigint, store_id bigint, receipt_date date, week_end date, units bigint, cost_amt double,
        loaded_at timestamp_ntz""",
    "price_feed": """
        store_nbr string, div_nbr string, item_nbr string, sku_nbr string, product_nbr string,
        start_date string, price string, loaded_at timestamp_ntz""",
    "products": """
        product_id bigint, item_no int, bu_no int, bu_name string, div_no int, div_name string,
        line_no int, line_name string, class_no int, class_name string, description string,
        season_code string, list_price double, unit_cost double, purge_date date""",
    "product_attrs": """
        product_ref string, div_no int, line_no int, class_no int, product_type string, attr_type string""",
    "sku_hier": """
        sku_id bigint, chain_code string, group_no int, business_no int, div_no int, line_no int,
        subline_no int, class_no int, sku_desc string""",
    "fiscal_calendar": "cal_date date, fiscal_year int, week_no int",
    "stores": "store_id bigint, store_desc string",
    "store_members": "store_id bigint, member_id bigint, units bigint",
    "similar_members": "store_id bigint, member_id bigint, similar_member_id bigint, avg_distance double",
    "similar_stores": "store_id bigint, similar_store_id bigint, member_count bigint",
    "events": """
        event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string""",
}
# The look-alike model's tables. Additional seasons share tables with the same names prefixed by "season_".
LOOK_ALIKE_TABLES = ("store_members", "similar_members", "similar_stores")
WAREHOUSE_SCHEMAS |= {
    f"season_{name}": f"{WAREHOUSE_SCHEMAS[name]}, season string"
    for name in LOOK_ALIKE_TABLES
}

WEEKLY_FACT_SCHEMA = """
    sku_id bigint, business_no int, div_no int, line_no int, subline_no int, class_no int, store_id bigint,
    fiscal_week int, week_end date, product_type string, attr_type string, product_id bigint,
    on_hand bigint, unsellable bigint, in_transit bigint, on_order bigint, sold_units bigint,
    received_units bigint, received_cost double, item_no int, list_price double, class_path string,
    line_path string"""

RANGE_DICTIONARY_SCHEMA = """
    level string, div_no int, product_type string, level_key string, season string, season_status string,
    fingerprint string, range_no bigint, prefix string"""

TAGGED_PURCHASES_SCHEMA = """
    member_id bigint, fiscal_week int, store_id bigint, ringing_store_id bigint, sold_status string,
    sku_id bigint, product_id bigint, class_tag string, attr_tag string, type_tag string, line_tag string,
    all_tag string, product_type string, div_no int, line_no int, class_no int, season_code string,
    season string, season_status string, product_label string, units bigint, net_amt double,
    gross_amt double, margin_amt double, earn_amt double, burn_amt double, run_no int"""

CURRENT_PRICES_SCHEMA = (
    "store_id bigint, product_id bigint, sku_no bigint, start_date date, price double"
)

ELASTICITY_DATA_SCHEMA = """
    store_id bigint, bu_no int, div_no int, line_no int, class_no int, cal_week int, div_group string,
    class_key string, log_units double, log_price double"""

ELASTICITY_PAIRS_SCHEMA = """
    store_id bigint, class_key string, price_class string, div_group string, elasticity double"""

STORE_PRODUCTS_SCHEMA = """
    store_id bigint, product_id bigint, kind string, donor_store_id bigint, member_count bigint, bu_no int,
    div_no int, div_name string, line_no int, line_name string, class_no int, class_name string,
    item_no int, description string, list_price double, unit_cost double, units bigint, donor_units bigint,
    sell_through double, paid_price double, price_share double, max_member_count bigint,
    donor_div_units bigint, store_div_units bigint"""

RANGE_DECISIONS_SCHEMA = """
    store_id bigint, product_id bigint, div_group string, units bigint, scaled_units double, price double,
    potential_profit double, kind string, pick_rank int, decision string, expected_units double,
    expected_revenue double, expected_margin double"""

RANGE_RESULTS_SCHEMA = """
    season string, store_id bigint, product_id bigint, div_group string, kind string, pick_rank int,
    decision string, bu_no int, div_no int, div_name string, line_no int, line_name string, class_no int,
    class_name string, item_no int, description string, list_price double, unit_cost double,
    donor_store_id bigint, member_count bigint, max_member_count bigint, donor_units bigint,
    donor_div_units bigint, store_div_units bigint, units bigint, sell_through double, paid_price double,
    price_share double, scaled_units double, price double, potential_units double, potential_profit double,
    expected_units double, expected_revenue double, expected_margin double"""

# Per-season table: the results without product names and descriptions, plus the requested business unit.
STORED_DECISIONS_SCHEMA = f"""{RANGE_DECISIONS_SCHEMA}, bu_no int, div_no int, line_no int, class_no int, item_no int,
    list_price double, unit_cost double, donor_store_id bigint, member_count bigint, max_member_count bigint,
    donor_units bigint, donor_div_units bigint, store_div_units bigint, sell_through double,
    paid_price double, price_share double, potential_units double, requested_bu_no int"""


def parse_column_types(schema: str) -> dict[str, str]:
    """Parse one of this module's flat DDL schemas into an ordered mapping of column name to type."""
    return dict(column.split() for column in schema.split(","))


def column_names(schema: str) -> list[str]:
    """Return the column names of a declared schema, in order."""
    return list(parse_column_types(schema))
