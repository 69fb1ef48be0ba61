import math
import zlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfsmith.llm import queries
from shelfsmith.llm.packing import best_fit, pack_documents
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ids_to_bytes,
    generate_corpus,
    documents,
    reference_token_ids,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows


def chunk_documents(rows, capacity):
    for (doc_id, _), ids in zip(
        rows, reference_token_ids([text for _, text in rows], 1)
    ):
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), ids_to_bytes(chunk)


def get_contiguous_fill_sizes(placements):
    fill_sizes = {}
    for sequence_id, offset, length in collect_sorted_rows(
        placements, "sequence_id", "offset", "length"
    ):
        assert offset == fill_sizes.get(sequence_id, 0)
        fill_sizes[sequence_id] = offset + length
    return list(fill_sizes.values())


@given(
    st.integers(1, 70).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=80)
        )
    )
)
def test_best_fit_matches_linear_scan(case):
    (capacity, lengths), fill_sizes = case, {}
    for length, (bin_id, offset) in zip(
        lengths, best_fit(lengths, capacity), strict=True
    ):
        assert (
            offset
            == fill_sizes.get(bin_id, 0)
            == max(
                (fill for fill in fill_sizes.values() if fill + length <= capacity),
                default=0,
            )
        )
        fill_sizes[bin_id] = offset + length


@pytest.mark.parametrize("group_pieces", [50_000, 200])
def test_packs_edge_case_rows_losslessly_with_high_utilization(
    spark, tokenizer, group_pieces
):
    rows = [
        *EDGE_CASE_ROWS,
        *generate_corpus(1, 400, most_words=70),
        (50, "a " * 255),
        (51, "a " * 256),
    ]
    packing = pack_documents(documents(spark, rows), tokenizer, 1, 256, group_pieces)
    assert_same_rows(packing.pieces.drop("piece_id"), list(chunk_documents(rows, 256)))
    placements_df = packing.pieces.join(packing.places, "piece_id")
    fill_sizes = get_contiguous_fill_sizes(placements_df)
    assert max(fill_sizes) == 256 and len(fill_sizes) < 1.015 * sum(fill_sizes) / 256

    sequences = {row.sequence_id: row for row in packing.sequences().collect()}
    assert sum(len(row.ids) for row in sequences.values()) == 4 * sum(fill_sizes)
    for piece in placements_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_duplicate_rows_are_distributed_across_groups(spark, tokenizer):
    packing = pack_documents(
        documents(spark, [(7, "the same row")] * 1000), tokenizer, 1, 64, 100
    )
    group_sizes = Counter(
        sequence_id % 10
        for (sequence_id,) in collect_sorted_rows(packing.places, "sequence_id")
    )
    assert group_sizes.total() == 1000 and max(group_sizes.values()) < 150


def test_empty_input_returns_no_sequences(spark, tokenizer):
    assert (
        pack_documents(documents(spark, []), tokenizer, 1).sequences().collect() == []
    )


def test_sample_corpus_packing_matches_reference_best_fit_decreasing(
    spark, sample_dir, sample_rows
):
    actual = queries.packed_pieces(spark, sample_dir).toArrow()
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in chunk_documents(sample_rows, 4096)
    ]
    assert_same_rows(actual.drop_columns(["sequence_id", "offset"]), expected)
    fill_sizes = get_contiguous_fill_sizes(actual)
    reference_fills = []
    for piece in sorted(
        actual.to_pylist(),
        key=lambda row: (-row["length"], row["doc_id"], row["piece"]),
    ):
        best_fill = max(
            (fill for fill in reference_fills if fill + piece["length"] <= 4096),
            default=0,
        )
        reference_fills += [] if best_fill else [0]
        assert piece["offset"] == reference_fills[piece["sequence_id"]] == best_fill
        reference_fills[piece["sequence_id"]] += piece["length"]
    assert (
        max(fill_sizes) <= 4096
        and len(fill_sizes) <= math.ceil(sum(fill_sizes) / 4096) + 1
    )
