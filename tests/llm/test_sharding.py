import re
import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfsmith.llm import queries
from shelfsmith.llm.sharding import assign_shards, write_shards
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import create_df

SIZES = {"hot": 1200, "large": 500, None: 200, "small": 37}


@pytest.fixture(scope="module")
def mixed(spark):
    sources = [source for source, size in SIZES.items() for _ in range(size)]
    return create_df(spark, "doc_id bigint, source string", enumerate(sources))


def assert_balanced_and_contiguous(assigned, num_shards):
    assignments = collect_sorted_rows(assigned, "shard", "slot")
    sizes = [
        sum(shard == shard_id for shard, _ in assignments)
        for shard_id in range(num_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert assignments == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


def test_shards_and_their_prefixes_preserve_source_proportions(mixed):
    assigned = assign_shards(mixed, 7).toArrow()
    assert_balanced_and_contiguous(assigned, 7)
    rows = collect_sorted_rows(assigned, "shard", "slot", "source")
    for prefix_length in (40, 1000):
        for shard in range(7):
            counts = Counter(
                source
                for shard_id, slot, source in rows
                if shard_id == shard and slot < prefix_length
            )
            assert all(
                abs(counts[source] - counts.total() * size / len(rows)) < 2
                for source, size in SIZES.items()
            )


@pytest.mark.parametrize("shards, seed", [(7, 0), (16, 3)])
def test_assignments_match_reference_sort_by_fractional_rank(mixed, shards, seed):
    hash_cols = (
        F.xxhash64(F.lit(seed), name).alias(f"{name}_lot")
        for name in ("doc_id", "source")
    )
    ranks, fractional_ranks = Counter(), []
    for row in sorted(mixed.select(*hash_cols, "*").collect()):
        ranks[row.source] += 1
        phase = row.source_lot % 2**30 / 2**30
        fractional_ranks.append(
            ((ranks[row.source] - phase) / SIZES[row.source], row.doc_id)
        )
    shard_sizes, expected = Counter(), []
    for position, (_, doc_id) in enumerate(sorted(fractional_ranks)):
        shard = position * shards // len(fractional_ranks)
        expected.append((doc_id, shard, shard_sizes[shard]))
        shard_sizes[shard] += 1
    assert_same_rows(
        assign_shards(mixed, shards, seed=seed).select("doc_id", "shard", "slot"),
        expected,
    )


def test_order_depends_only_on_seed(mixed):
    def get_ordered_ids(docs, seed):
        return [
            doc_id
            for *_, doc_id in collect_sorted_rows(
                assign_shards(docs, 3, seed=seed), "shard", "slot", "doc_id"
            )
        ]

    baseline = get_ordered_ids(mixed, 1)
    assert (
        baseline
        == get_ordered_ids(mixed.repartition(5), 1)
        != get_ordered_ids(mixed, 2)
    )
    hot_ids = [doc_id for doc_id in baseline if doc_id < SIZES["hot"]]
    assert 0.4 < sum(a < b for a, b in zip(hot_ids, hot_ids[1:])) / len(hot_ids) < 0.6


@pytest.mark.parametrize(
    "rows, shards", [(EDGE_CASE_ROWS, 4), (EDGE_CASE_ROWS, 16), ([], 2)]
)
def test_edge_case_rows_get_slots_and_keep_their_columns(spark, rows, shards):
    docs = documents(spark, rows)
    assigned_df = assign_shards(docs, shards)
    assert_balanced_and_contiguous(assigned_df, shards)
    assert_same_rows(assigned_df.drop("shard", "slot"), docs.drop("shard", "slot"))


def test_assigns_unique_slots_when_many_doc_ids_are_null(spark):
    # Joining the null-ID rows to each other's slots would take ten billion comparisons.
    doc_id = F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id")
    assigned_df = assign_shards(
        spark.range(300_000).select("id", doc_id, F.lit("web").alias("source")), 2
    )
    slot_count = F.count_distinct("shard", "slot")
    assert assigned_df.agg(
        F.count_distinct("id"), slot_count, F.max("slot")
    ).first() == (300_000, 300_000, 149_999)


def test_written_shards_are_sorted_by_slot(mixed, out):
    write_shards(assign_shards(mixed, 2), out)
    files = sorted(Path(out, "shard=1").glob("*.parquet"))
    assert [
        slot for path in files for slot in pq.read_table(path)["slot"].to_pylist()
    ] == list(range(968))


def test_sample_corpus_is_fully_sharded_without_shuffling_text(
    spark, sample_dir, sample_rows, capsys
):
    sharded_df = queries.stratified_shards(spark, sample_dir)
    sharded_df.explain("formatted")
    shuffle_inputs = re.findall(r"Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)
    actual = sharded_df.toArrow()
    assert_balanced_and_contiguous(actual, 16)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in sample_rows
    ]
    assert collect_sorted_rows(actual, "doc_id", "size", "text_crc32") == expected
