from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfsmith import Warehouse
from shelfsmith.jobs import elasticities, range_planning, scoring
from shelfsmith.settings import DEFAULTS, SEASONS
from shelfsmith.sources.csv_files import read_csv
from shelfsmith.sources.folded_log import UpsertTable
from shelfsmith.sources.schemas import RANGE_RESULTS_SCHEMA
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.expected import ExpectedResults
from tests.support.faults import list_parquet_files, stopped_at

TOPS = scoring.Request.parse("43_41", "104")


@pytest.mark.parametrize(
    "store, divisions, unit",
    [("../1", "38", 103), (1, "38;", 103), (1, "38", -1), (None, "38", 1)],
)
def test_rejects_malformed_arguments_before_writing(
    warehouse, out, store, divisions, unit
):
    with pytest.raises(ValueError):
        scoring.score_store(
            warehouse, out, store, scoring.Request.parse(divisions, unit)
        )
    assert not Path(out).exists()


def test_score_store_is_idempotent_and_exports_csv_files(
    spark, warehouse, expected, out
):
    expected_rows = expected["score_one_store"]
    store_id = expected_rows["store_id"][0].as_py()
    for _ in range(2):
        assert_same_rows(
            scoring.score_store(warehouse, out, store_id, TOPS).select(
                expected_rows.column_names
            ),
            expected_rows,
        )
    assert scoring.score_store(warehouse, out, 123456, TOPS).count() == 0

    assert (
        range_planning.season_table(spark, out).read().count() == expected_rows.num_rows
    )
    exports = {
        "elasticity_data",
        "elasticity_wide",
        "elasticity_pairs",
        "store_products_fw",
        "decisions_fw",
    }
    assert all(
        any(Path(out, f"{store_id}_104_41_43_fw", f"{name}_csv").rglob("*.csv"))
        for name in exports
    )
    results_df = read_csv(
        spark, f"{out}/{store_id}_104_41_43_fw/results_fw_csv", RANGE_RESULTS_SCHEMA
    ).drop("season")
    store_query = (
        f"FROM season_results WHERE store_id = {store_id} AND div_group = '41_43'"
    )
    assert_same_rows(results_df, expected.sql(store_query, uses=["season_results"]))
    with pytest.raises(ValueError, match="overlap the stored group 41_43"):
        scoring.score_store(warehouse, out, store_id, scoring.Request.parse("41", 104))
    with pytest.raises(ValueError, match="overlap the stored group 41_43"):
        scoring.score_stores(
            warehouse, out, scoring.Request.parse("38_43", 104), excluded=()
        )
    progress_df = spark.read.parquet(f"{out}/progress").filter(
        F.col("store_id") == store_id
    )
    assert [
        event for _, event in collect_sorted_rows(progress_df, "logged_at", "event")
    ] == ["started", "finished"] * 2


def test_interrupted_run_resumes_with_remaining_stores(spark, warehouse, expected, out):
    def run_scoring(source):
        return scoring.score_stores(
            source, out, scoring.Request.parse("38", 103), stores_per_wave=6
        )

    def count_finished_events():
        return Counter(
            collect_sorted_rows(
                spark.read.parquet(f"{out}/progress").filter("event = 'finished'"),
                "store_id",
            )
        )

    stores = Counter(collect_sorted_rows(scoring.get_stores_to_score(warehouse)))
    expected_rows = expected["score_all_stores"]
    with stopped_at(UpsertTable, "replace_where"):
        run_scoring(warehouse)
    masters_only = Warehouse(
        spark,
        f"{out}/nowhere",
        {name: warehouse[name] for name in ("stores", "products")},
    )
    with stopped_at(UpsertTable, "replace_where", call=2, after=True):
        run_scoring(masters_only)
    assert Counter() < count_finished_events() < stores
    assert_same_rows(
        run_scoring(masters_only).select(expected_rows.column_names), expected_rows
    )
    assert count_finished_events() == stores
    results_df = read_csv(
        spark, f"{out}/stores_103_38_fw/*/results_fw_csv", RANGE_RESULTS_SCHEMA
    )
    decision_cols = ["store_id", "product_id", "decision"]
    assert collect_sorted_rows(results_df, *decision_cols) == collect_sorted_rows(
        expected_rows, *decision_cols
    )

    files_before = list_parquet_files(out)
    assert (
        run_scoring(masters_only).count() == expected_rows.num_rows
        and list_parquet_files(out) == files_before
    )


def test_result_files_include_previously_scored_stores(spark, warehouse, expected, out):
    group_query = "FROM season_results WHERE div_group = '41_43'"
    store_ids = sorted(
        set(expected.sql(group_query, uses=["season_results"])["store_id"].to_pylist())
    )
    scoring.score_store(warehouse, out, store_ids[0], TOPS)
    # The second run includes one additional store; the third has no stores left to score.
    for excluded_id in (store_ids[-1], -1, store_ids[1]):
        scoring.score_stores(warehouse, out, TOPS, excluded=[excluded_id])
        stores_df = scoring.get_stores_to_score(warehouse, [excluded_id])
        run_dir = scoring.run_folder(out, TOPS, TOPS.applied_to(DEFAULTS), stores_df)
        results_df = read_csv(
            spark, f"{run_dir}/results_fw_csv", RANGE_RESULTS_SCHEMA
        ).drop("season")
        assert_same_rows(
            results_df, expected.sql(f"{group_query} AND store_id <> {excluded_id}")
        )


def test_stages_sharing_a_directory_keep_runs_and_seasons_isolated(
    spark, warehouse, expected, out
):
    def run_optimization():
        range_planning.optimize_store_ranges(spark, out)
        return range_planning.season_table(spark, out).read().drop("bu_no", "season")

    expected_rows = expected["optimize_store_ranges"]
    store_id = expected["score_one_store"]["store_id"][0].as_py()
    range_planning.export_store_products(warehouse, out)
    elasticities.export_elasticity_data(warehouse, out, stores=store_id)
    elasticities.fit_elasticity_pairs(spark, out)
    assert_same_rows(
        run_optimization(),
        expected.sql(f"FROM optimize_store_ranges WHERE store_id = {store_id}"),
    )

    elasticities.export_elasticity_data(warehouse, out)
    for divisions in (None, "41_43"):
        elasticities.fit_elasticity_pairs(spark, out, divisions=divisions)
        assert_same_rows(run_optimization(), expected_rows)

    spring_settings = DEFAULTS.for_season("ss")
    with pytest.raises(FileNotFoundError, match="products of the season ss"):
        range_planning.optimize_store_ranges(spark, out, spring_settings)
    range_planning.export_store_products(warehouse, out, spring_settings)
    with pytest.raises(FileNotFoundError, match="elasticities for the season ss"):
        range_planning.optimize_store_ranges(spark, out, spring_settings)
    elasticities.fit_elasticity_pairs(spark, out, divisions="41")
    with pytest.raises(
        ValueError, match="fitted in the group 41, but now belongs to 41_43"
    ):
        run_optimization()


def test_rescoring_replaces_table_and_reports_changes(spark, warehouse, expected, out):
    def get_outcomes_by_key(results):
        rows = collect_sorted_rows(
            results["optimize_store_ranges"],
            "store_id",
            "product_id",
            "kind",
            "pick_rank",
        )
        return {row[:2]: row[2:] for row in rows}

    cutoff = date(2017, 12, 1)
    old = get_outcomes_by_key(
        ExpectedResults.of_folder(warehouse.folder, loaded_before=cutoff)
    )
    new = get_outcomes_by_key(expected)
    expected_changes = []
    for key in {key for key, _ in old.items() ^ new.items()}:
        (old_kind, old_rank), (new_kind, new_rank) = old.get(
            key, (None, None)
        ), new.get(key, (None, None))
        change_type = (
            "inserted" if key not in old else "deleted" if key not in new else "updated"
        )
        expected_changes.append(
            (*key, change_type, old_kind, new_kind, old_rank, new_rank)
        )
    assert {change[2] for change in expected_changes} == {
        "inserted",
        "deleted",
        "updated",
    }

    scoring.score_chain(warehouse.loaded_between(None, cutoff), out)
    assert_same_rows(scoring.rescore_chain(warehouse, out), expected_changes)
    assert scoring.rescore_chain(warehouse, out).count() == 0
    stored_df = range_planning.season_table(spark, out).read()
    assert_same_rows(
        stored_df.drop("bu_no", "season"), expected["optimize_store_ranges"]
    )


@pytest.mark.parametrize("name", ["ss", "basic"])
def test_each_season_uses_its_own_products_and_output_table(warehouse, out, name):
    decisions_df = scoring.score_chain(
        warehouse, out, replace(DEFAULTS, season=SEASONS[name])
    )
    assert {path.name for path in Path(out).iterdir()} == {
        f"decisions_{name}",
        f"results_{name}_csv",
    }
    rows = collect_sorted_rows(
        decisions_df.join(warehouse["products"], "product_id"),
        "season_code",
        "decision",
    )
    assert {code for code, _ in rows} <= set(SEASONS[name].codes)
    counts = Counter(decision for _, decision in rows)
    assert 0 < counts["Optim"] <= counts["Current"]


def test_existing_store_product_table_is_not_overwritten(spark, warehouse, out):
    spark.range(1).write.parquet(f"{out}/store_products_fw")
    files_before = list_parquet_files(out)
    with pytest.raises(FileExistsError):
        range_planning.export_store_products(warehouse, out)
    assert list_parquet_files(out) == files_before
