"""Distributed suffix tree construction.

1. Sample token positions from all texts to find the contexts that are too frequent for one task: the tree top.
2. Count the words that follow those contexts, including the vocabulary, into a table partitioned by word.
3. Shuffle every token once, to the partition that owns its subtree. Each partition looks up the counts of its
   distinct top states and words in that table, then builds its subtrees and scores its tokens.

Results do not depend on where the top ends. Every routing key is a function of the row's content, so a retried
task sends each row to the same partition. Rows are pre-aggregated before the shuffle, so even the hottest key
adds only one row per text chunk or per partition to the task that receives it.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfsmith.llm.arrays import combine, factorize_pairs, index_in_sorted, mix64
from shelfsmith.llm.branches import Subtrees, Questions, SharedTreeTop
from shelfsmith.llm.bundles import (
    BUNDLE_SCHEMA,
    sum_bundles_by_key,
    sum_by_key,
    encode_bundles,
    iter_decoded_chunks,
    decode_bundles,
)
from shelfsmith.llm.suffix_tree import Grams, TreeParams, FrequentWordCodec, Top
from shelfsmith.llm.tasks import broadcast_object, repartition_and_group
from shelfsmith.session import get_compute_parallelism, setting, get_shuffle_partitions
from shelfsmith.sources.workspace import materialize

Batches = Iterator[pa.RecordBatch]

# Expected samples from a full partition. A context with at least a quarter of this is added to the top.
_SAMPLES_PER_PARTITION = 128
# The top is broadcast, at about 80 bytes per state.
_MOST_STATES = 5_000_000
# Words with at least this fraction of the tokens get a compact id. At most five million can qualify.
_FREQUENT_WORD_MIN_FRACTION = 2e-7
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class TokenSource(NamedTuple):
    """A DataFrame and the function that converts a task's batches into bounded chunks of tokens."""

    rows: DataFrame
    read: Callable[[Batches], Iterable[Grams]]


class SuffixTreeBuilder:
    """Builds a suffix tree from token sources. The constructor eagerly finds and counts the tree top."""

    def __init__(self, sources: list[TokenSource], params: TreeParams) -> None:
        self._sources = sources
        self._spark = sources[0].rows.sparkSession
        top = self._find_top(params.part_tokens)
        self._counts = self._count_top(top)
        totals, distinct_counts = self._sizes(top)
        self.trunk = SharedTreeTop(
            params, top, totals, distinct_counts, self._short_words(totals[0])
        )
        self._shared = broadcast_object(self._spark, self.trunk)

    def deal(self, wave: int) -> DataFrame:
        """Return the token bundles for the partitions of one wave."""
        top_broadcast = self._shared
        return self._map(
            lambda grams: top_broadcast.value.deal(grams, wave), BUNDLE_SCHEMA
        )

    def harvest(
        self,
        extract: Callable[[Subtrees], pa.Table],
        schema: str,
        aggregate: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Run ``extract`` on every partition's subtrees, then ``aggregate`` and materialize each wave's output.

        Each row has a ``state``. Rows of pruned states also get a ``kept_depth``: the depth of the longest
        retained suffix. ``aggregate`` must pass through the rows with a ``gain``, which determine the pruning.
        """
        wave_dfs = (
            aggregate(self._grow(wave, extract, schema))
            for wave in range(self.trunk.top.waves)
        )
        df = reduce(
            DataFrame.unionByName,
            (self._store_and_free(wave_df, "branches") for wave_df in wave_dfs),
        )
        return df.filter(F.isnull("gain")).join(
            F.broadcast(self._pruned_states(df)), "state", "left"
        )

    def _map(
        self, func: Callable[[Grams], Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        return self._map_tasks(
            lambda chunks: (batch for grams in chunks for batch in func(grams)), schema
        )

    def _map_tasks(
        self, func: Callable[[Iterable[Grams]], Batches], schema: str
    ) -> DataFrame:
        def map_source(
            df: DataFrame, read: Callable[[Batches], Iterable[Grams]]
        ) -> DataFrame:
            return df.mapInArrow(lambda batches: func(read(batches)), schema)

        return reduce(
            DataFrame.union, (map_source(*source) for source in self._sources)
        )

    def _store_and_free(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize ``df`` and have Spark delete its shuffle files before the next shuffle is written."""
        with setting(self._spark, _SHUFFLE_CLEANUP_CONF, "true"):
            return materialize(df, label)

    def _find_top(self, part_tokens: int) -> Top:
        """Find the frequent contexts. Sampling per token also catches those concentrated in a few texts."""
        rate = min(_SAMPLES_PER_PARTITION / part_tokens, 1)

        def sample_contexts(chunks: Iterable[Grams]) -> Batches:
            rng = np.random.default_rng(TaskContext.get().partitionId())
            for grams in chunks:
                yield grams.contexts(
                    np.flatnonzero(rng.random(len(grams.texts)) < rate)
                )

        sample_df = self._map_tasks(
            sample_contexts, "context long, parent long, word long, depth long"
        )
        counts_df = sample_df.groupBy(sample_df.columns).count()
        frequent_df = counts_df.filter(
            (F.col("count") >= rate * part_tokens / 4) | (F.col("depth") == 0)
        )
        top_contexts = frequent_df.limit(_MOST_STATES + 1).toArrow()
        if len(top_contexts) > _MOST_STATES:
            raise ValueError(
                f"over {_MOST_STATES} contexts are too frequent for one part; raise part_tokens"
            )
        return Top.of_sample(
            top_contexts, rate * part_tokens, get_compute_parallelism(self._spark)
        )

    def _count_top(self, top: Top) -> DataFrame:
        """Return bundles of (state, word, count) rows, one bundle per word partition."""
        top_broadcast = broadcast_object(self._spark, top)
        num_partitions = top.parts

        def count_pairs(grams: Grams) -> Batches:
            weights = grams.uses[1].take(grams.texts)
            train_indices = np.flatnonzero(weights > 0)
            states = top_broadcast.value.states_of(grams).take(train_indices)
            codes = grams.codes[0].take(train_indices)
            pair_ids, unique_indices = factorize_pairs(states, codes)
            states = states.take(unique_indices)
            words = grams.words.take(codes.take(unique_indices))
            counts = np.bincount(pair_ids, weights.take(train_indices)).astype(np.int64)
            # A frequent word follows many states, so partition by (state, word) first to avoid skew.
            yield encode_bundles(
                mix64(combine(states, words)) % num_partitions,
                np.stack([states, words, counts]),
            )

        def sum_and_expand_suffixes(batches: Batches) -> Batches:
            rows, top = (
                sum_bundles_by_key(batches, width=3, keys=2),
                top_broadcast.value,
            )
            depths = top.depths.take(rows[0])
            suffixes = (np.stack([path.take(rows[0]), *rows[1:]]) for path in top.paths)
            rows = np.hstack(
                [
                    suffix_rows.compress(depths >= n, axis=1)
                    for n, suffix_rows in enumerate(suffixes)
                ]
            )
            yield encode_bundles(rows[1] % num_partitions, rows)

        def merge_counts(batches: Batches) -> Batches:
            rows = sum_bundles_by_key(batches, width=3, keys=2)
            yield encode_bundles(rows[1] % num_partitions, rows)

        by_pair = (
            self._map(count_pairs, BUNDLE_SCHEMA)
            .groupBy("route")
            .applyInArrow(sum_and_expand_suffixes, BUNDLE_SCHEMA)
        )
        return self._store_and_free(
            by_pair.groupBy("route").applyInArrow(merge_counts, BUNDLE_SCHEMA),
            "top_counts",
        )

    def _sizes(self, top: Top) -> tuple[np.ndarray, np.ndarray]:
        """Return the total and distinct counts of the tokens that follow each state."""

        def count_by_state(batches: Batches) -> Batches:
            for states, _, counts in iter_decoded_chunks(batches, width=3):
                sizes = sum_by_key(
                    np.stack([states, counts, np.ones_like(counts)]), keys=1
                )
                yield pa.record_batch(list(sizes), ["state", "total", "kinds"])

        sizes = self._counts.mapInArrow(
            count_by_state, "state long, total long, kinds long"
        )
        return _sums_by_state(sizes, top, "total", "kinds")

    def _short_words(self, total_tokens: float) -> FrequentWordCodec:
        def filter_frequent_words(batches: Batches) -> Batches:
            for states, words, counts in iter_decoded_chunks(batches, width=3):
                is_frequent = (states == 0) & (
                    counts >= max(_FREQUENT_WORD_MIN_FRACTION * total_tokens, 2)
                )
                yield pa.record_batch(
                    {"word": words[is_frequent], "count": counts[is_frequent]}
                )

        frequent_words = self._counts.mapInArrow(
            filter_frequent_words, "word long, count long"
        ).toArrow()
        return FrequentWordCodec(
            frequent_words.sort_by([("count", "descending"), ("word", "ascending")])[
                "word"
            ].to_numpy()
        )

    def _grow(
        self, wave: int, extract: Callable[[Subtrees], pa.Table], schema: str
    ) -> DataFrame:
        top_broadcast = self._shared

        def build_subtrees(token_bundles: pa.Table, responses: pa.Table) -> pa.Table:
            shared_top = top_broadcast.value
            counts = decode_bundles(
                responses.sort_by("sender"), len(shared_top.top.paths)
            )
            subtrees = Subtrees(
                decode_bundles(token_bundles, shared_top.width), counts, shared_top
            )
            pa.default_memory_pool().release_unused()
            return pa.concat_tables(
                [extract(subtrees), subtrees.gains()], promote_options="default"
            )

        grouped_tokens = _group_by_route(self.deal(wave))
        return grouped_tokens.cogroup(
            _group_by_route(self._ask_top(grouped_tokens))
        ).applyInArrow(build_subtrees, f"{schema}, gain double")

    def _ask_top(self, grouped_tokens: GroupedData) -> DataFrame:
        """Look up the counts for each partition's ``Questions``. Sorting by ``sender`` restores request order."""
        top_broadcast = self._shared

        def build_requests(route: tuple[pa.Scalar, ...], bundles: pa.Table) -> pa.Table:
            requests = Questions.of(
                decode_bundles(bundles, top_broadcast.value.width, leading=2),
                top_broadcast.value,
            )
            requester = np.full(len(requests.routes), route[0].as_py())
            pa.default_memory_pool().release_unused()
            return pa.table(
                encode_bundles(
                    requests.routes,
                    np.stack([requester, requests.states, requests.words]),
                )
            )

        def lookup_counts(
            route: tuple[pa.Scalar, ...], requests: pa.Table, count_bundles: pa.Table
        ) -> pa.Table:
            shared_top, (states, words, counts) = top_broadcast.value, decode_bundles(
                count_bundles, width=3
            )
            keys, order = np.unique(combine(states, words), return_index=True)
            counts = np.append(counts.take(order), 0)
            responses = [requests.schema.empty_table()]
            for requesters, states, words in iter_decoded_chunks([requests], width=3):
                paths, hashes = shared_top.top.paths[:, states].astype(
                    np.int64
                ), shared_top.short.restore(words)
                indices = np.stack(
                    [index_in_sorted(combine(path, hashes), keys) for path in paths]
                )
                responses.append(
                    pa.table(encode_bundles(requesters, counts.take(indices)))
                )
            table = pa.concat_tables(responses)
            return table.append_column("sender", pa.repeat(route[0], len(table)))

        requests = grouped_tokens.applyInArrow(build_requests, BUNDLE_SCHEMA).groupBy(
            "route"
        )
        counts = self._counts.groupBy("route")
        return requests.cogroup(counts).applyInArrow(
            lookup_counts, f"{BUNDLE_SCHEMA}, sender long"
        )

    def _pruned_states(self, df: DataFrame) -> DataFrame:
        shared_top, top = self.trunk, self.trunk.top
        (gains,) = _sums_by_state(df.filter(F.isnotnull("gain")), top, "gain")
        depths = top.kept_depths(shared_top.rules.retains(shared_top.totals, gains))
        pruned = np.flatnonzero(depths < top.depths)
        return self._spark.createDataFrame(
            pa.table({"state": pruned, "kept_depth": depths[pruned]})
        )


def _group_by_route(bundles: DataFrame) -> GroupedData:
    """Group with the full shuffle partition count, as cogroup requires, so all consumers reuse one shuffle."""
    return repartition_and_group(
        bundles, get_shuffle_partitions(bundles.sparkSession), "route"
    )


def _sums_by_state(
    df: DataFrame, top: Top, *column_names: str
) -> tuple[np.ndarray, ...]:
    states, *sums = (
        column.to_numpy()
        for column in df.groupBy("state").sum(*column_names).toArrow().columns
    )
    return tuple(np.bincount(states, values, len(top.depths)) for values in sums)
