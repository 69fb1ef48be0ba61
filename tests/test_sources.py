import random
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfsmith import Warehouse
from shelfsmith.concurrency import run_concurrently
from shelfsmith.operators.elasticity import build_price_matrix
from shelfsmith.sources import csv_files, wide_csv, workspace
from shelfsmith.sources.warehouse import SchemaMismatchError
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import create_df, table

DATA_SCHEMA = "store_id bigint, div_group string, cal_week int, class_key string, log_units double, log_price double"


def test_csv_round_trip_preserves_arbitrary_strings(spark, out):
    # Synthetic strings that cover CSV edge cases.
    rng = random.Random(3)
    texts = [None, "", "null", "NA", " ", "\\N", "x" * 50_000]
    texts += [
        "".join(rng.choices('",\\\n\r\t #a\0é😀', k=rng.randint(1, 8)))
        for _ in range(3000)
    ]
    schema = "id int, middle string, amount double, last string"
    df = create_df(
        spark,
        schema,
        [
            (row_id, text, rng.random() * 1e-9, text)
            for row_id, text in enumerate(texts)
        ],
    )
    assert collect_sorted_rows(
        csv_files.export_csv(df, out, schema)
    ) == collect_sorted_rows(df)


def test_csv_export_uses_custom_null_value(spark, out):
    df = create_df(spark, "id int, value double", [(1, None), (2, 0.0)]).coalesce(1)
    assert_same_rows(csv_files.export_csv(df, out, "id int, value double", "null"), df)
    assert next(Path(out).glob("*.csv")).read_text() == "id,value\n1,null\n2,0.0\n"


@pytest.mark.parametrize("schema", ["b string, a string", "a int, b string"])
def test_read_csv_fails_on_schema_mismatch(spark, out, schema):
    csv_files.write_csv(create_df(spark, "a string, b string", [("x", "y")]), out)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_files.read_csv(spark, out, schema).collect()


def test_writes_one_wide_csv_per_run_with_its_own_columns(spark, out):
    rows = [
        (1, "7", 5, "b", 1.0, 2.0),
        (1, "7", 5, "a", 3.0, None),
        (1, "7", 6, "a", 4.0, 5.0),
    ]
    rows += [(2, "7", 5, "c", 0.0, 1.0), (2, "7", 5, None, 0.0, None)]
    wide_csv.write_wide_tables(
        build_price_matrix(create_df(spark, DATA_SCHEMA, rows)), out
    )
    assert {
        path.parent.name: path.read_text().splitlines()
        for path in Path(out).glob("*/*.csv")
    } == {
        "run=1.7": [
            "cal_week,class_key,log_units,a,b",
            "5,a,3.0,,2.0",
            "5,b,1.0,,2.0",
            "6,a,4.0,5.0,",
        ],
        "run=2.7": ["cal_week,class_key,log_units,c", "5,c,0.0,1.0"],
    }
    assert wide_csv.read_wide_tables(spark, out).count() == 3 * 2 + 1

    wide_csv.write_wide_tables(
        build_price_matrix(create_df(spark, DATA_SCHEMA, [])), out
    )
    assert wide_csv.read_wide_tables(spark, out).collect() == []


def test_pivot_rejects_duplicate_class_within_week(spark, out):
    df = create_df(
        spark, DATA_SCHEMA, [(1, "7", 5, "a", 1.0, 2.0), (1, "7", 5, "a", 1.0, None)]
    )
    with pytest.raises(Exception, match="store 1 has a class twice in week 5"):
        wide_csv.write_wide_tables(build_price_matrix(df), out)


def test_schema_check_reports_missing_columns_and_type_mismatches(spark, out):
    lines_df = (
        table(spark, "pos_lines", {}).drop("net_amt").withColumn("units", F.lit("1"))
    )
    lines_df.write.parquet(f"{out}/pos_lines.parquet")
    with pytest.raises(
        SchemaMismatchError,
        match="units is string, expected bigint; net_amt is missing",
    ):
        Warehouse(spark, out).check_schema("pos_lines")


def test_loads_split_at_midnight_regardless_of_session_time_zone(spark, configure):
    timestamps = [datetime(2017, 9, 30, 23, 59), datetime(2017, 10, 1)]
    lines_df = table(
        spark,
        "pos_lines",
        *(
            {"ticket_id": i, "loaded_at": loaded_at}
            for i, loaded_at in enumerate(timestamps)
        ),
    )
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    warehouse = Warehouse(spark, "", {"pos_lines": lines_df})
    assert collect_sorted_rows(
        warehouse.loaded_between(None, date(2017, 10, 1))["pos_lines"], "ticket_id"
    ) == [(0,)]
    assert collect_sorted_rows(
        warehouse.loaded_between(date(2017, 10, 1), None)["pos_lines"], "ticket_id"
    ) == [(1,)]


def test_sql_with_named_tables_and_parameters(spark):
    warehouse = Warehouse(
        spark, "", {"stores": table(spark, "stores", (1, "North"), (2, "South"))}
    )
    actual_df = warehouse.sql(
        "SELECT store_desc FROM {stores} WHERE store_id = :store", store=2
    )
    assert collect_sorted_rows(actual_df) == [("South",)]


def test_materialize_writes_to_shared_directory(spark):
    materialized_df = workspace.materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        workspace.get_shared_root(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert workspace.get_shared_root(configured_session) == "hdfs:///shared"


def test_run_concurrently_preserves_order_and_propagates_properties_and_errors(spark):
    spark.sparkContext.setLocalProperty("owner", "planning")
    assert run_concurrently(
        spark, lambda: 1, lambda: spark.sparkContext.getLocalProperty("owner")
    ) == [1, "planning"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
