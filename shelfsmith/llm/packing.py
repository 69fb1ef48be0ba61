"""Best-fit packing of documents into training sequences (Ding et al., 2024).

Only documents longer than a sequence are split. Pieces are hash-partitioned into groups of bounded size, so
each group reflects the corpus's length distribution, and each group is packed using best-fit decreasing.
Packing shuffles only the lengths; token ids stay in storage until the sequences are requested.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsmith.llm.arrays import parent_indices, concat_ranges, to_binary
from shelfsmith.llm.repeats import transform_duplicates
from shelfsmith.llm.tasks import chunks, broadcast_object, text_or_empty
from shelfsmith.llm.tokenizer import Tokenizer
from shelfsmith.sources.workspace import materialize


class PackingResult(NamedTuple):
    """Document pieces and their placements, each with one row per ``piece_id``.

    ``pieces`` holds the ``doc_id``, ``piece`` index, ``start`` offset in the document, ``length`` and token
    ``ids``. ``places`` holds the ``sequence_id`` and the ``offset`` within that sequence.
    """

    pieces: DataFrame
    places: DataFrame

    def sequences(self) -> DataFrame:
        """Return each sequence's ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
        parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "parts"
        )
        grouped_df = (
            self.pieces.join(self.places, "piece_id").groupBy("sequence_id").agg(parts)
        )
        return grouped_df.select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )


class OpenBins:
    """Open bins indexed by remaining capacity, with a segment tree tracking the maximum in each range."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def add(self, bin_id: int, remaining: int) -> None:
        """Add a bin with the given remaining capacity."""
        self._bins[remaining].append(bin_id)
        self._mark(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length`` and return its id and remaining capacity, or None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._mark(remaining, 0)
        return bin_id, remaining

    def _mark(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node //= 2


def best_fit(lengths: Sequence[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Assign each positive length, in order, to its best-fit bin and yield the bin id and offset."""
    bins, num_bins = OpenBins(capacity), 0
    for length in lengths:
        bin_id, remaining = bins.take_tightest(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        if remaining > length:
            bins.add(bin_id, remaining - length)
        yield bin_id, capacity - remaining


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    capacity: int = 4096,
    pieces_per_group: int = 50_000,
) -> PackingResult:
    """Tokenize each text, append ``end_id``, and pack the ids into sequences of at most ``capacity`` tokens.

    Longer documents are split into pieces of ``capacity`` tokens plus a remainder. Each task packs about
    ``pieces_per_group`` pieces, breaking length ties by document order. Null or empty text encodes to just
    ``end_id``. All rows are packed, including those with null or duplicate ids. Other columns are ignored, and
    empty input produces no pieces. Long texts are encoded in full before splitting and must fit in task memory.
    """
    broadcast_tokenizer = broadcast_object(docs.sparkSession, tokenizer)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            ids, token_counts = broadcast_tokenizer.value.encode(chunk["text"], end_id)
            piece_counts = -(-token_counts // capacity)
            doc_idx = parent_indices(piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            lengths = np.minimum(token_counts[doc_idx] - piece_idx * capacity, capacity)
            metadata = {
                "doc_id": chunk["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
            }
            yield pa.record_batch(
                {**metadata, "length": lengths, "ids": to_binary(ids, lengths)}
            )

    pieces_df = materialize(
        docs.select(F.col("doc_id").cast("long"), text_or_empty())
        .mapInArrow(
            tokenize_and_split,
            "doc_id long, piece int, start long, length long, ids binary",
        )
        .withColumn("piece_id", F.monotonically_increasing_id())
        .withColumn("lot", F.xxhash64("doc_id", "piece", "ids")),
        "pieces",
    )
    num_groups = max(1, math.ceil(pieces_df.count() / pieces_per_group))

    def pack_group(group: pa.Table) -> pa.Table:
        tie_breakers = [
            (name, "ascending") for name in ("doc_id", "piece", "lot", "piece_id")
        ]
        ordered = group.sort_by([("length", "descending"), *tie_breakers])
        bin_ids, offsets = np.array(
            list(best_fit(ordered["length"].to_pylist(), capacity))
        ).T
        sequence_ids = bin_ids * num_groups + ordered["group"].to_numpy()
        return pa.table(
            {
                "piece_id": ordered["piece_id"],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    # Rehash duplicate rows by piece_id to avoid skew: they share a hash and would all land in one group.
    lengths_df = transform_duplicates(
        pieces_df.drop("ids", "start"),
        ["lot"],
        lambda df: df.withColumn("lot", F.xxhash64("piece_id")),
    )
    assigned_df = lengths_df.withColumn("group", F.pmod("lot", F.lit(num_groups)))
    placements_df = assigned_df.groupBy("group").applyInArrow(
        pack_group, "piece_id long, sequence_id long, offset long"
    )
    return PackingResult(pieces_df.drop("lot"), materialize(placements_df, "places"))
