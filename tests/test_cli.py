import pytest

from shelfsmith import cli
from shelfsmith.jobs import range_planning
from shelfsmith.sources.folded_log import UpsertTable
from shelfsmith.streaming.overdue import OVERDUE_COUNTS_SCHEMA
from shelfsmith.streaming.sku_histories import FIRST_SALES_SCHEMA
from tests.support.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture
def run(warehouse, out):
    return lambda *arguments: cli.main(
        ["--warehouse", warehouse.folder, "--out", out, *arguments]
    )


def test_stages_run_individually_with_settings_file(
    spark, run, expected, out, tmp_path
):
    settings_path = tmp_path / "rules.toml"
    settings_path.write_text("choice.method = 'seed'")
    for command in (
        "export-elasticity-data",
        "fit-elasticities",
        "export-store-products",
        "optimize",
    ):
        run("--settings", str(settings_path), command)
    picks = range_planning.season_table(spark, out).read().filter("pick_rank > 0")
    columns = ("store_id", "product_id", "pick_rank")
    assert collect_sorted_rows(picks, *columns) == collect_sorted_rows(
        expected["seed_only_range_choice"], *columns
    )
    for _ in range(2):
        run("plan-transfers")
    transfers = collect_sorted_rows(
        spark.read.parquet(f"{out}/transfers_fw"),
        "product_id",
        "from_store_id",
        "to_store_id",
    )
    assert 0 < len(transfers) == len(set(transfers))
    run("assess-delisting")
    dropped = (
        range_planning.season_table(spark, out).read().filter("decision = 'Current'")
    )
    risks = spark.read.parquet(f"{out}/delisting_risk_fw")
    assert collect_sorted_rows(risks, *columns[:2]) == collect_sorted_rows(
        dropped, *columns[:2]
    )


def test_merge_load_and_extend_dictionary_build_range_dictionary(
    spark, run, expected, out
):
    run("merge-load", "2016-01-01", "2019-01-01")
    run("extend-dictionary", "first")
    dictionary = spark.read.parquet(f"{out}/growing_dictionary").drop("batch")
    assert_same_rows(dictionary, expected["range_dictionary"])


def test_stream_processes_all_files_in_landing_directory(
    spark, warehouse, run, expected, out
):
    warehouse["daily_receipts"].write.parquet(f"{out}/landing")
    run("stream", "receipts", f"{out}/landing")
    assert_same_rows(
        spark.read.parquet(f"{out}/receipts").drop("batch"),
        expected["stream_distinct_receipts"],
    )


def test_two_source_stream_requires_two_landing_directories(
    spark, warehouse, run, expected, out
):
    for name in cli.STREAMS["first-sales"]:
        warehouse[name].write.parquet(f"{out}/{name}")
    with pytest.raises(ValueError, match="daily_receipts, pos_lines"):
        run("stream", "first-sales", f"{out}/daily_receipts")
    run("stream", "first-sales", f"{out}/daily_receipts", f"{out}/pos_lines")
    first_sales = UpsertTable(
        spark, f"{out}/first_sales", FIRST_SALES_SCHEMA, ["store_id", "sku_id"]
    )
    assert_same_rows(first_sales.read(), expected["stream_receipt_to_first_sale"])


def test_feed_monitoring_and_price_response_commands_produce_reports(
    spark, warehouse, run, expected, out, configure, capsys
):
    configure({"spark.sql.shuffle.partitions": "2"})
    for job in ("overdue-counts", "price-response"):
        for name in cli.STREAMS[job]:
            warehouse[name].write.parquet(f"{out}/{name}")
        run("stream", job, *(f"{out}/{name}" for name in cli.STREAMS[job]))
    report = spark.read.parquet(f"{out}/price_response_report")
    assert_same_rows(report, expected["stream_price_change_response"])
    alerts = UpsertTable(
        spark, f"{out}/overdue_counts", OVERDUE_COUNTS_SCHEMA, ["store_id"]
    )
    assert_same_rows(alerts.read(), expected["stream_overdue_counts"])
    run("validate-events")
    assert "invalid_k" in capsys.readouterr().out


def test_query_writes_result_table(spark, run, expected, out):
    run("query", "product_seasons")
    assert_same_rows(
        spark.read.parquet(f"{out}/product_seasons"), expected["product_seasons"]
    )


@pytest.mark.parametrize(
    "arguments",
    ["fit-elasticities", "extend-dictionary first", "optimize", "plan-transfers"],
)
def test_stage_fails_when_upstream_output_is_missing(run, arguments):
    with pytest.raises(FileNotFoundError):
        run(*arguments.split())


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "score-store x 38 103",
        "score-store 1 38, 103",
        "query nothing",
        "--conf flag validate",
        "--settings missing.toml validate",
    ],
)
def test_rejects_malformed_arguments(run, arguments):
    with pytest.raises(SystemExit):
        run(*arguments.split())
