"""Score texts with a probabilistic suffix tree trained on a full corpus.

Training counts every token after every context, and retains the contexts whose next-token distribution
diverges from that of their suffix. A token is scored using the longest retained suffix of the preceding text.
The tree grows with the corpus, so it stays distributed; see ``growth`` for how it is partitioned across tasks.

To train on and score the same corpus, use ``fit_and_score``, which shuffles each token once. To reuse a model
on other texts, use ``fit_language_model`` and ``score_texts``. Both approaches produce the same scores.
"""

import math
from collections import Counter
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsmith.llm.arrays import SCORE_UNIT, mix64
from shelfsmith.llm.branches import SCORE_SUM_COLUMNS, Subtrees
from shelfsmith.llm.bundles import BUNDLE_SCHEMA, sum_bundles_by_key, encode_bundles
from shelfsmith.llm.growth import Batches, SuffixTreeBuilder, TokenSource
from shelfsmith.llm.suffix_tree import TOKENIZED_SCHEMA, Grams, TreeParams, tokenized
from shelfsmith.llm.tasks import MB, chunks, freeze_worker_gc, text_or_empty
from shelfsmith.sources.workspace import materialize

_TEXT_AT_ONCE = 4 * MB
_CHUNKS_PER_FILE = 6
_BATCHES_AT_ONCE = 30


class LanguageModel(NamedTuple):
    """A pruned suffix tree stored as a regular DataFrame that can be saved and loaded.

    ``counts`` records how often each ``word`` had ``context`` as its longest retained context. Words are hashed
    and listed most recent first in a context. A context's counts are summed over all rows it is a prefix of.
    """

    counts: DataFrame
    rules: TreeParams

    def states_by_depth(self) -> Counter[int]:
        """Return the number of retained contexts of each length."""
        depth = F.explode(F.sequence(F.lit(0), F.size("context"))).alias("depth")
        suffixes_df = self.counts.select("context", depth).select(
            "depth", F.slice("context", 1, "depth")
        )
        return Counter(
            dict(suffixes_df.distinct().groupBy("depth").count().collect()) | {0: 1}
        )


def fit_language_model(
    docs: DataFrame,
    max_depth: int = 4,
    min_count: int = 2,
    min_divergence: float = 0.02,
    discount: float = 0.75,
    part_tokens: int = 400_000,
) -> LanguageModel:
    """Fit a model on all texts in full. Tokens are ASCII-lowercased words plus an end-of-text token.

    A context of up to ``max_depth`` tokens is retained, along with its suffixes, if it occurs at least
    ``min_count`` times and its leave-one-out Kullback-Leibler divergence from its suffix is at least
    ``min_divergence`` nats. Leave-one-out needs two occurrences, so the default tests every testable context.
    Words and counts following a retained context are never pruned, however rare. Each task processes about
    ``part_tokens`` tokens at a time, at 400 bytes per token; this setting does not affect the result.

    Only the text column is read, so other columns may have any names. Null text is treated as empty, and
    duplicate rows are counted each time. Long texts are not truncated and must fit in task memory. Empty
    input produces a model with only the empty context.
    """
    params = _validate_params(
        TreeParams(max_depth, min_count, min_divergence, discount, part_tokens)
    )
    builder = SuffixTreeBuilder(
        [_build_token_source(docs, F.lit(None), F.lit(True), max_depth)], params
    )
    counts_df = builder.harvest(
        Subtrees.counts, "context array<long>, word long, count long, state long"
    )
    context = F.slice("context", 1, F.coalesce("kept_depth", F.lit(max_depth))).alias(
        "context"
    )
    totals_df = counts_df.groupBy(context, "word").agg(F.sum("count").alias("count"))
    return LanguageModel(materialize(totals_df, "language_model"), params)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the log10 probability of the full text as ``score`` for each ``doc_id``.

    ``n_tokens`` is the token count including the end-of-text token, and ``n_known`` counts the tokens seen in
    training. ``base_score`` is the log10 probability under an add-one unigram model of the same counts.

    Null or empty text consists of just the end-of-text token. Long texts are not truncated and must fit in
    task memory. Rows with the same id are summed as one document, rows with a null id are dropped, and other
    columns are ignored. Empty input returns no rows. A model trained on no text assigns every text probability 1.
    """
    max_depth = model.rules.max_depth
    counts_source = TokenSource(
        model.counts,
        lambda batches: (
            Grams.of_counts(pa.concat_batches(group), max_depth)
            for group in batched(batches, _BATCHES_AT_ONCE)
        ),
    )
    # The model is already pruned, so retain every context that has a count.
    params = model.rules._replace(min_count=1, min_divergence=-math.inf)
    return _aggregate_scores(
        SuffixTreeBuilder(
            [
                counts_source,
                _build_token_source(docs, F.col("doc_id"), F.lit(False), max_depth),
            ],
            params,
        )
    )


def fit_and_score(
    docs: DataFrame,
    learn_from: Column,
    max_depth: int = 4,
    min_count: int = 2,
    min_divergence: float = 0.02,
    discount: float = 0.75,
    part_tokens: int = 400_000,
) -> DataFrame:
    """Fit a model on the rows where ``learn_from`` is true, then score all rows.

    Output and edge cases match ``fit_language_model`` followed by ``score_texts``, with an extra
    ``train_tokens`` column holding the number of training tokens.
    """
    params = _validate_params(
        TreeParams(max_depth, min_count, min_divergence, discount, part_tokens)
    )
    builder = SuffixTreeBuilder(
        [_build_token_source(docs, F.col("doc_id"), learn_from, max_depth)], params
    )
    return _aggregate_scores(builder).withColumn(
        "train_tokens", F.lit(int(builder.trunk.totals[0])).cast("long")
    )


def _validate_params(params: TreeParams) -> TreeParams:
    if params.min_count < 2:
        raise ValueError(f"min_count must be at least 2, not {params.min_count}")
    if not 0 < params.discount <= 1:
        raise ValueError(
            f"discount must lie above 0 and not above 1, unlike {params.discount}"
        )
    return params


def _build_token_source(
    docs: DataFrame, doc_id: Column, is_training: Column, max_depth: int
) -> TokenSource:
    """Tokenize texts and materialize them for reuse across passes. Rows with a non-null ``doc_id`` are scored."""

    def tokenize_batches(batches: Batches) -> Batches:
        return map(tokenized, chunks(batches, _TEXT_AT_ONCE))

    def read_ngrams(batches: Batches) -> Iterator[Grams]:
        freeze_worker_gc()
        return (
            Grams.of_texts(batch[row:], max_depth)
            for batch in batches
            for row in range(len(batch))
        )

    input_df = docs.select(
        text_or_empty(),
        F.coalesce(doc_id.cast("long"), F.lit(0)).alias("doc_id"),
        is_training.eqNullSafe(True).cast("int").alias("learned"),
        doc_id.isNotNull().cast("int").alias("scored"),
    )
    options = {"compression": "zstd", "maxRecordsPerFile": _CHUNKS_PER_FILE}
    return TokenSource(
        materialize(
            input_df.mapInArrow(tokenize_batches, TOKENIZED_SCHEMA), "tokens", **options
        ),
        read_ngrams,
    )


def _aggregate_scores(builder: SuffixTreeBuilder) -> DataFrame:
    num_partitions = builder.trunk.top.parts

    def partition_by_document(subtrees: Subtrees) -> pa.Table:
        sums = subtrees.sums()
        return pa.table(encode_bundles(mix64(sums[0]) % num_partitions, sums))

    def merge_partial_sums(table: pa.Table) -> pa.Table:
        sums = sum_bundles_by_key(
            [table.select(["heads", "tails"]).drop_null()],
            len(SCORE_SUM_COLUMNS),
            keys=2,
        )
        gains = table.select(["state", "gain"]).drop_null()
        return pa.concat_tables(
            [pa.table(list(sums), SCORE_SUM_COLUMNS), gains], promote_options="default"
        )

    def sum_by_document(df: DataFrame) -> DataFrame:
        return df.groupBy("route").applyInArrow(
            merge_partial_sums, f"{' long, '.join(SCORE_SUM_COLUMNS)} long, gain double"
        )

    sums_df = builder.harvest(
        partition_by_document, f"{BUNDLE_SCHEMA}, state long", sum_by_document
    ).filter(F.isnull("kept_depth"))
    return sums_df.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in ("n_tokens", "n_known")),
        (-F.sum("base_cost") * SCORE_UNIT).alias("base_score"),
        (-F.sum("cost") * SCORE_UNIT).alias("score"),
    )
