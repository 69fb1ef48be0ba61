"""Group spelling variants: rare words at edit distance 1 from a much more frequent word.

The vocabulary is indexed in one frequency-vector trie, whose leaves are range-partitioned into shards. The
shard boundaries form a small trie of their own. Each word is first searched in that trie to find the shards
within its edit budget, and is routed only to those. Within a shard, the search continues to the leaves, where
the candidate words are verified.
"""

import math
import string
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsmith.functions.numeric import coalesce_zero
from shelfsmith.llm.arrays import count_unique_rows, run_starts, concat_ranges
from shelfsmith.llm.count_trie import NOTHING, CountTrie, Paths, EncodedWords, WordTrie
from shelfsmith.llm.tasks import broadcast_object
from shelfsmith.session import get_compute_parallelism, get_shuffle_partitions
from shelfsmith.sources.workspace import IterationCheckpointer, materialize

Batches = Iterator[pa.RecordBatch]

# Regex character class for ASCII and Latin-1 letters.
LATIN_LETTERS = r"[A-Za-z\u00C0-\u00FF]"
# Shard boundaries are sampled and broadcast, so the shard count is capped. Past the cap, shards grow instead.
_SAMPLE_PER_SHARD, _MOST_SHARDS = 32, 30_000


def extract_words(docs: DataFrame, letters: str = LATIN_LETTERS) -> DataFrame:
    """Return the ``doc_id`` and ASCII-lowercased ``word`` for every maximal run of letters in the full text.

    Null and empty texts produce no rows. Duplicate rows are each processed, and other columns are ignored.
    """
    matches = F.regexp_extract_all("text", F.lit(f"{letters}+"), 0)
    runs = docs.select("doc_id", F.explode(matches).alias("run"))
    lowercased = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return runs.select(
        "doc_id",
        F.when(runs.run.rlike("[A-Z]"), lowercased).otherwise(runs.run).alias("word"),
    )


def count_words(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Return each ``word`` and its count ``n``, filtered by ``min_length`` (code points) and ``min_count``."""
    counts = (
        words.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return counts.filter(F.col("n") >= min_count)


def group_variants(
    counts: DataFrame, min_ratio: float = 2, shard_words: int = 100_000
) -> DataFrame:
    """Compute ``form``, ``form_n``, ``root`` and ``n_near`` for each ``word`` with count ``n``.

    Two words are neighbors if they differ by exactly one inserted, deleted or substituted code point, and
    ``n_near`` is a word's neighbor count. ``form`` is its most frequent neighbor, with ties broken by
    code-point order, provided that neighbor is at least ``min_ratio`` times as frequent as the word; otherwise
    it is null. Following ``form`` links transitively leads to ``root``, which identifies the group.

    Counts of duplicate words are summed. Null words and words without a positive count are dropped. Words may
    be empty or very long. Other columns are ignored, and empty input returns no rows. ``shard_words`` is the
    approximate number of words a task holds in memory and does not affect the result.
    """
    if min_ratio <= 1:
        raise ValueError(
            f"min_ratio must exceed 1, or forms could lead in a circle; it is {min_ratio}"
        )
    totals = counts.groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    words = materialize(totals.filter(F.isnotnull("word") & (F.col("n") > 0)), "words")

    top_neighbor = F.min(F.struct(-F.col("other_n"), "other", "other_n")).alias("best")
    neighbors = (
        find_near_pairs(words, shard_words)
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), top_neighbor)
    )
    form = F.when(F.col("best.other_n") >= min_ratio * F.col("n"), F.col("best"))
    columns = {
        "form": form.other,
        "n_near": coalesce_zero("n_near"),
        "form_n": form.other_n,
    }
    forms = materialize(
        words.join(neighbors, "word", "left").withColumns(columns).drop("best"), "forms"
    )

    with_roots = forms.join(_resolve_roots(forms), "word", "left").withColumn(
        "root", F.coalesce("root", "word")
    )
    return with_roots.select("word", "form", "root", "n", "n_near", "form_n")


def find_near_pairs(words: DataFrame, shard_words: int = 100_000) -> DataFrame:
    """Pair each ``word`` with every ``other`` word at edit distance 1 and its count ``other_n``.

    ``words`` must be a materialized table of distinct words. A word's neighbor count is at most twice its
    length times the alphabet size.
    """
    spark = words.sparkSession
    num_words = words.count()
    num_shards = min(
        max(get_compute_parallelism(spark), math.ceil(num_words / shard_words)),
        _MOST_SHARDS,
    )
    sample = words.sample(
        min(_SAMPLE_PER_SHARD * num_shards / max(num_words, 1), 1.0), seed=0
    )
    boundaries_bc = broadcast_object(
        spark, _compute_shard_boundaries(sample, num_shards)
    )

    def route_partition(batches: Batches) -> Batches:
        return (
            _route_to_shards(batch, boundaries_bc.value)
            for batch in filter(len, batches)
        )

    hashed_words = words.select("word", "n", F.xxhash64("word").alias("lot"))
    return (
        hashed_words.mapInArrow(
            route_partition, "word string, n long, shard long, is_guest boolean"
        )
        .repartitionById(
            min(num_shards, get_shuffle_partitions(spark)), F.col("shard").cast("int")
        )
        .sortWithinPartitions("shard", "is_guest")
        .mapInArrow(_search_shards, "word string, other string, other_n long")
    )


def _compute_shard_boundaries(sample: DataFrame, num_shards: int) -> CountTrie:
    """Build a trie of the shards' upper-bound vectors. A leaf too large for one shard appears several times."""
    sample_words = EncodedWords(
        sample.select("word").toArrow()["word"].combine_chunks()
    )
    leaves = np.sort(sample_words.leaves)
    boundary_leaves = (
        leaves[np.arange(1, num_shards) * len(leaves) // num_shards]
        if len(leaves)
        else leaves
    )
    return CountTrie(sample_words.vectors[:, boundary_leaves])


def _route_to_shards(batch: pa.RecordBatch, boundaries: CountTrie) -> pa.RecordBatch:
    """Replicate each word to every shard its search reaches. ``is_guest`` is false only in its primary shard."""
    words = EncodedWords(batch["word"])
    paths = Paths(
        *map(np.concatenate, zip(*boundaries.search(words.vectors, dead_ends=True)))
    )
    # A boundary leaf spans the shards on both sides of the boundary.
    shard_counts = paths.stops - paths.starts + 1
    leaves, shards, _ = count_unique_rows(
        paths.vectors.repeat(shard_counts), concat_ranges(paths.starts, shard_counts)
    )
    word_idx = words.members(leaves)
    shards = shards.repeat(words.sizes[leaves])

    exact_paths = np.flatnonzero(paths.spent == NOTHING)
    word_paths = exact_paths[np.argsort(paths.vectors[exact_paths])][words.leaves]
    primary_shards = (
        paths.starts[word_paths] + batch["lot"].to_numpy() % shard_counts[word_paths]
    )
    routed = batch.select(["word", "n"]).take(word_idx)
    return routed.append_column("shard", shards).append_column(
        "is_guest", shards != primary_shards[word_idx]
    )


def _search_shards(batches: Batches) -> Batches:
    """Yield neighbor pairs by indexing each shard's primary words and streaming its replicas against the index.

    Input must be sorted by shard, with primary words first. Primary words are also matched with each other.
    """
    runs = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(
            [*run_starts(*map(np.asarray, batch.columns[2:])), len(batch)]
        )
    )
    indexed_shard = None
    for (shard, is_replica), group in groupby(
        runs, lambda run: [column[0].as_py() for column in run.columns[2:]]
    ):
        if not is_replica:
            indexed_shard = shard
            indexed_words = pa.concat_batches(list(group))
            trie = WordTrie(EncodedWords(indexed_words["word"]))
            group = [indexed_words]
        for queries in group if shard == indexed_shard else ():
            for query_idx, match_idx, is_mutual in trie.near(
                EncodedWords(queries["word"])
            ):
                yield _pairs(queries.take(query_idx), indexed_words.take(match_idx))
                yield _pairs(
                    indexed_words.take(match_idx[~is_mutual]),
                    queries.take(query_idx[~is_mutual]),
                )


def _pairs(left: pa.RecordBatch, right: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        {"word": left["word"], "other": right["word"], "other_n": right["n"]}
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Find the root of each word with a ``form`` by pointer jumping. Each join doubles the links followed."""
    checkpointer = IterationCheckpointer("roots")
    links = forms.select("word", F.col("form").alias("root")).dropna()
    while True:
        next_hops = links.select(
            F.col("word").alias("root"), F.col("root").alias("further")
        )
        joined = links.select("word", "root").join(next_hops, "root", "left")
        links = checkpointer.advance(
            joined.withColumn("root", F.coalesce("further", "root"))
        )
        if links.filter(F.isnotnull("further")).isEmpty():
            return links.select("word", "root")
