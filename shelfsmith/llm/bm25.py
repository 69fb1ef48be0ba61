"""Exact BM25 top-k search.

Each scan task builds inverted index shards from its own documents, so no text is shuffled. All shards score
with corpus-wide statistics, which makes their scores comparable: merging the per-shard top-k gives exactly
the same results as a single global index.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsmith.llm.arrays import (
    SCORE_UNIT,
    count_unique_rows,
    from_list_array,
    lengths_to_offsets,
    parent_indices,
    index_in,
    concat_ranges,
    to_list_array,
)
from shelfsmith.llm.block_max import BlockMaxIndex
from shelfsmith.llm.sharded_search import (
    ScoreThresholdFn,
    Matches,
    Shard,
    assign_query_blocks,
    read_shards,
    search_shards,
    shard_to_batch,
    store_blocks,
    store_shards,
)
from shelfsmith.llm.tasks import (
    MB,
    chunks,
    map_text,
    repartition_and_group,
    text_or_empty,
)
from shelfsmith.llm.words import term_tokens
from shelfsmith.sources.workspace import materialize

_SHARD_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, terms array<long>, list_sizes array<int>, "
    "docs array<int>, counts array<int>"
)
_QUERY_BLOCK_SCHEMA = "query_ids array<long>, counts array<int>, terms array<long>, numbers array<int>, block long"
_CHUNKS_PER_SHARD = 8


class Bm25Index(NamedTuple):
    """Materialized index shards, per-term document frequencies, and corpus statistics."""

    shards: DataFrame
    frequencies: DataFrame
    documents: int
    average_length: float


class _ScoredShard(NamedTuple):
    """The query ``terms`` present in a shard, and their posting ``lists`` in the same order."""

    terms: np.ndarray
    lists: BlockMaxIndex


def build_index(docs: DataFrame, shard_bytes: int = 36 * MB) -> Bm25Index:
    """Build a sharded inverted index, with at most about ``shard_bytes`` of text per shard.

    Null and empty texts count as documents of length 0 and match nothing. Long texts are not truncated and
    must fit in task memory. Rows with a null id are dropped, and duplicate ids are indexed as separate
    documents. Other columns are ignored. Empty input produces an empty index.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_chunks in batched(
            chunks(batches, shard_bytes // _CHUNKS_PER_SHARD), _CHUNKS_PER_SHARD
        ):
            yield shard_to_batch(_build_inverted_index(shard_chunks))

    valid_docs = docs.select(F.col("doc_id").cast("long"), text_or_empty()).filter(
        F.col("doc_id").isNotNull()
    )
    shards = store_shards(
        valid_docs.mapInArrow(build_shards, _SHARD_SCHEMA), "bm25_shards"
    )
    list_sizes = shards.select(F.inline(F.arrays_zip("terms", "list_sizes")))
    doc_freqs = list_sizes.groupBy(F.col("terms").alias("term")).agg(
        F.sum("list_sizes").alias("documents")
    )
    num_docs, total_length = (
        shards.select(F.explode("lengths")).agg(F.count("*"), F.sum("col")).first()
    )
    average_length = total_length / num_docs if total_length else 1
    return Bm25Index(
        shards, materialize(doc_freqs, "frequencies"), num_docs, average_length
    )


def search(
    index: Bm25Index,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_terms: int = 4_000_000,
) -> DataFrame:
    """Return the ``rank``, ``doc_id`` and ``score`` of the top ``k`` matches per ``query_id`` and ``text``.

    Each distinct query term adds ``idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / average))``,
    with ``idf = ln(1 + (N - df + 0.5) / (df + 0.5))``, rounded up to a multiple of 2**-32. Ties go to the
    lower ``doc_id``. Only documents that share a term match, so a null or empty query returns no rows.
    Queries with a null id are dropped, and duplicate ids keep the lexicographically smallest text. Long
    queries are not truncated. Other columns are ignored, and the result is empty if there are no queries or
    no documents. A task holds about ``block_terms`` query terms in memory at a time.
    """
    query_terms = (
        queries.select(F.col("query_id").cast("long"), text_or_empty())
        .filter(F.col("query_id").isNotNull())
        .groupBy("query_id")
        .agg(F.min("text").alias("text"))
        .select("query_id", map_text(_distinct_terms, "array<long>").alias("items"))
    )
    assigned, num_blocks = assign_query_blocks(
        materialize(query_terms, "bm25_queries").filter(F.size("items") > 0),
        block_terms,
    )
    terms_by_block = assigned.select(
        "block", F.explode("items").alias("term")
    ).distinct()
    doc_freq_store = store_blocks(
        terms_by_block.join(index.frequencies, "term"), "bm25_holders"
    )
    query_store = store_blocks(
        repartition_and_group(assigned, num_blocks, "block").applyInArrow(
            _encode_query_block, _QUERY_BLOCK_SCHEMA
        ),
        "bm25_blocks",
    )
    num_docs = index.documents
    average_length = index.average_length

    def score_shard(shard: Shard, block_ids: list[int]) -> _ScoredShard:
        doc_freqs = reduce(
            np.maximum,
            (doc_freq_store.look_up(block, shard["terms"], 0) for block in block_ids),
        )
        term_indices = np.flatnonzero(doc_freqs)
        idf = np.log(
            1
            + (num_docs - doc_freqs[term_indices] + 0.5)
            / (doc_freqs[term_indices] + 0.5)
        )
        length_norms = 1 - b + b * shard["lengths"] / average_length
        return _ScoredShard(
            shard["terms"][term_indices],
            _score_posting_lists(shard, term_indices, idf, k1, length_norms),
        )

    def search_block(
        shard: _ScoredShard, block: int, get_thresholds: ScoreThresholdFn
    ) -> Matches:
        if not (
            encoded := next(read_shards(query_store.read(block).to_batches()), None)
        ):
            return
        terms = index_in(encoded["terms"], shard.terms)[encoded.pop("numbers")]
        pa.default_memory_pool().release_unused()
        counts = np.add.reduceat(
            terms >= 0, lengths_to_offsets(encoded["counts"])[:-1], dtype=np.int32
        )
        query_ids = encoded["query_ids"][counts > 0]
        terms = terms[terms >= 0]
        counts = counts[counts > 0]
        thresholds = get_thresholds(query_ids) / SCORE_UNIT
        for query_idx, doc_ids, scores in shard.lists.top_of_each(
            terms, counts, k, thresholds
        ):
            yield query_ids[query_idx], doc_ids, scores * SCORE_UNIT

    matches = search_shards(
        index.shards, num_blocks, search_block, k, prepare=score_shard
    )
    return matches.withColumnRenamed("match_id", "doc_id")


def _encode_query_block(block: pa.Table) -> pa.Table:
    """Pack a query block into one row of query ids, term counts and dictionary-encoded terms."""
    terms, counts = from_list_array(block["items"].combine_chunks())
    encoded = terms.dictionary_encode()
    arrays = {
        "query_ids": block["query_id"].to_numpy(),
        "counts": counts,
        "terms": encoded.dictionary.to_numpy(),
        "numbers": encoded.indices.to_numpy(),
    }
    return pa.table(shard_to_batch(arrays)).append_column("block", block["block"][:1])


def _distinct_terms(texts: pa.Array) -> pa.Array:
    tokens = term_tokens(texts)
    text_indices, codes, _ = count_unique_rows(
        parent_indices(tokens.counts), tokens.codes
    )
    return to_list_array(
        tokens.hashes[codes], np.bincount(text_indices, minlength=len(texts))
    )


def _build_inverted_index(members: tuple[pa.RecordBatch, ...]) -> Shard:
    def extract_postings(chunk: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        tokens = term_tokens(chunk["text"])
        doc_indices, codes, term_freqs = count_unique_rows(
            parent_indices(tokens.counts), tokens.codes
        )
        postings_per_doc = np.bincount(doc_indices, minlength=len(chunk))
        doc_stats = chunk["doc_id"].to_numpy(), tokens.counts, postings_per_doc
        return *doc_stats, tokens.hashes[codes], term_freqs.astype(np.int32)

    doc_ids, lengths, postings_per_doc, hashes, term_freqs = map(
        np.concatenate, zip(*map(extract_postings, members))
    )
    encoded = pa.array(hashes).dictionary_encode()
    term_indices, doc_indices = encoded.indices.to_numpy(), parent_indices(
        postings_per_doc
    )
    list_sizes = np.bincount(term_indices)

    # Block-max bounds are tighter when adjacent documents are similar, so sort documents by their dominant
    # term (a proxy for language) and then by length.
    dominant_keys = np.zeros(len(doc_ids), np.int64)
    np.maximum.at(
        dominant_keys,
        doc_indices,
        list_sizes[term_indices] * term_freqs * len(list_sizes) + term_indices,
    )
    doc_order = np.lexsort([lengths, dominant_keys % max(len(list_sizes), 1)])
    doc_indices = np.argsort(doc_order).astype(np.int32)[doc_indices]
    posting_order = np.argsort(
        term_indices.astype(np.int64) * len(doc_order) + doc_indices
    )
    return {
        "doc_ids": doc_ids[doc_order],
        "lengths": lengths[doc_order],
        "terms": encoded.dictionary.to_numpy(),
        "list_sizes": list_sizes.astype(np.int32),
        "docs": doc_indices[posting_order],
        "counts": term_freqs[posting_order],
    }


def _score_posting_lists(
    shard: Shard,
    term_indices: np.ndarray,
    idf: np.ndarray,
    k1: float,
    length_norms: np.ndarray,
) -> BlockMaxIndex:
    """Build a block-max index of BM25 term scores for the posting lists at ``term_indices``, in that order."""
    sizes = shard["list_sizes"][term_indices]
    postings = concat_ranges(
        lengths_to_offsets(shard["list_sizes"])[term_indices], sizes
    )
    doc_indices = shard["docs"][postings].astype(np.min_scalar_type(len(length_norms)))
    term_freqs = shard["counts"][postings]
    term_scores = (
        np.repeat(idf, sizes)
        * term_freqs
        * (k1 + 1)
        / (term_freqs + k1 * length_norms[doc_indices])
    )
    return BlockMaxIndex(
        shard["doc_ids"], sizes, doc_indices, np.ceil(term_scores / SCORE_UNIT)
    )
