import zlib

import pytest

import corpus_pipeline
from shelfsmith.llm import queries
from shelfsmith.sources.workspace import materialize
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support.compare import collect_sorted_rows


def run_pipeline_stages(spark, docs_df, data_dir):
    results = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir), name))
    for input_df, output_df in zip(results, results[1:-1]):
        assert output_df.dtypes == input_df.dtypes and set(
            collect_sorted_rows(output_df)
        ) <= set(collect_sorted_rows(input_df))
    assert collect_sorted_rows(
        results[-1].filter("piece = 0"), "doc_id"
    ) == collect_sorted_rows(results[-2], "doc_id")
    return results


def test_stages_filter_target_documents_with_few_false_positives(spark, sample_dir):
    results = run_pipeline_stages(
        spark, queries.read_table(spark, sample_dir, "documents"), sample_dir
    )
    all_docs, quality_filtered, toxicity_filtered, deduplicated = (
        dict(collect_sorted_rows(df, "doc_id", "text")) for df in results[:-1]
    )
    labels = collect_sorted_rows(queries.read_table(spark, sample_dir, "labels"))
    low_quality_ids = {row[0] for row in labels if row[1] == 0}
    toxic_ids = {row[0] for row in labels if row[2] == 1}
    clean_ids = {row[0] for row in labels} - low_quality_ids - toxic_ids

    assert len(low_quality_ids & quality_filtered.keys()) < 0.05 * len(low_quality_ids)
    assert len(toxic_ids & toxicity_filtered.keys()) < 0.3 * len(
        toxic_ids & quality_filtered.keys()
    )
    assert len(clean_ids & toxicity_filtered.keys()) > 0.98 * len(clean_ids)
    assert len(deduplicated) == len(set(deduplicated.values()))
    assert (
        0.9 * len(set(toxicity_filtered.values()))
        < len(deduplicated)
        < len(toxicity_filtered)
        < len(all_docs)
    )

    packed_rows = collect_sorted_rows(corpus_pipeline.run(spark, sample_dir))
    assert packed_rows == collect_sorted_rows(results[-1]) and all(
        row[4] == zlib.crc32(row[-1]) for row in packed_rows
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_all_stages_handle_edge_case_and_empty_input(spark, sample_dir, rows):
    run_pipeline_stages(spark, documents(spark, rows), sample_dir)
