"""Select the best root-to-leaf paths in reply trees by pointer jumping with iterative self-joins.

A message has a ``conv_id``, a ``message_id`` within that conversation, the ``parent_id`` it replies to, and a
``score``. Each join doubles the length of every message's path segment, so the number of joins is logarithmic
in the longest path. A segment is stored as its aggregates and a pointer to the next ancestor, never as a list.
Only the selected paths are expanded, by following the same pointers again. Each join reads only the previous
join's output, so a single deep tree does not cause the shallow ones to be reshuffled.

The joins carry no text and are keyed by message, so trees may be of any size. If any tree is very large, the
joins are salted to handle skew, since all of its messages may point to the same ancestor.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsmith.functions.numeric import coalesce_zero
from shelfsmith.llm.repeats import transform_duplicates
from shelfsmith.operators.joins import look_up_in_slices
from shelfsmith.operators.ranking import top_k
from shelfsmith.sources.workspace import materialize

# Salt the joins when a tree has more messages than this, to spread it across tasks.
SKEW_THRESHOLD = 20_000
_SUM_COLUMNS = ("length", "rated", "score")


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert ``conv_id``, ``turn``, ``role``, ``text`` rows to unscored messages, each replying to the previous.

    Null turns sort last. Rows with the same turn, including duplicates, are ordered by role and text, with
    nulls replaced by empty strings. A null ``conv_id`` is a regular conversation. Other columns are dropped.
    """
    content_cols = (
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    )
    tiebreaker = F.row_number().over(
        Window.partitionBy("conv_id", "turn").orderBy("role", "text")
    )
    numbered = transform_duplicates(
        turns.select("conv_id", "turn", *content_cols, F.lit(1).alias("serial")),
        ["conv_id", "turn"],
        lambda duplicates: duplicates.withColumn("serial", tiebreaker),
    )
    message_id = F.struct(F.isnull("turn").alias("is_unnumbered"), "turn", "serial")
    parent_id = F.lag(message_id).over(
        Window.partitionBy("conv_id").orderBy(message_id)
    )
    id_cols = message_id.alias("message_id"), parent_id.alias("parent_id")
    return numbered.select(
        "conv_id", *id_cols, F.lit(None).cast("double").alias("score"), "role", "text"
    )


def select_best_paths(
    messages: DataFrame, branches: int = 1, crowd: int = SKEW_THRESHOLD
) -> DataFrame:
    """Return each conversation's best paths: ``conv_id``, ``branch``, ``score``, ``position``, ``message_id``.

    A path's score is the mean of its messages' finite scores. ``branch`` ranks paths from 1 to ``branches``
    by descending score, nulls last. Ties are broken by longest path, then by lowest leaf id. ``position``
    starts at 0 at the root.

    Ids may be of any orderable type. A message is a root if its parent is null, missing or itself, and a
    conversation may have several roots. Messages that lead into a cycle never reach a root and are dropped.
    Duplicate ids are merged using the lowest parent and the highest score. Other columns are ignored, and
    empty input returns no rows. ``crowd`` is the skew threshold and does not affect the result.
    """
    jump_tables = _build_jump_tables(_initial_segments(messages), crowd)
    parents = jump_tables[0].select(F.col("above").alias("node")).distinct()
    leaves = (
        reduce(DataFrame.union, jump_tables)
        .filter(F.isnull("above"))
        .join(parents, "node", "left_anti")
    )
    scored = leaves.select(
        "node.conv_id", F.try_divide("score", "rated").alias("score"), "length", "node"
    )
    top_leaves = top_k(
        scored,
        ["conv_id"],
        [F.desc("score"), F.desc("length"), "node"],
        branches,
        "branch",
    )

    path_nodes = top_leaves.select(
        "branch", "score", (F.col("length") - 1).alias("position"), "node"
    )
    # Every distance from a leaf is a sum of distinct powers of two. Take long jumps first to keep joins small.
    for level, segments in reversed(list(enumerate(jump_tables[:-1]))):
        ancestor = F.struct(
            (F.col("position") - 2**level).alias("position"),
            F.col("above").alias("node"),
        )
        path_nodes = (
            path_nodes.join(segments.select("node", "above").dropna(), "node", "left")
            .select(
                "branch",
                "score",
                F.inline(F.array(F.struct("position", "node"), ancestor)),
            )
            .filter(F.col("position") >= 0)
        )
    return path_nodes.select(
        "node.conv_id", "branch", "score", "position", "node.message_id"
    )


def _node_key(conv_id_col: str, message_id_col: str) -> Column:
    # Wrap the ids in a struct for null-safe equality.
    return F.struct(
        F.col(conv_id_col).alias("conv_id"), F.col(message_id_col).alias("message_id")
    )


def _initial_segments(messages: DataFrame) -> DataFrame:
    """Return a path segment of length one for each distinct message."""
    score = F.col("score").cast("double")
    deduplicated = messages.groupBy("conv_id", "message_id").agg(
        F.min(F.nullif("parent_id", "message_id")).alias("parent_id"),
        F.max(F.when(F.abs(score) < math.inf, score)).alias("score"),
    )
    return deduplicated.select(
        _node_key("conv_id", "message_id").alias("node"),
        F.when(F.isnotnull("parent_id"), _node_key("conv_id", "parent_id")).alias(
            "above"
        ),
        F.lit(1).cast("long").alias("length"),
        F.isnotnull("score").cast("long").alias("rated"),
        coalesce_zero("score").alias("score"),
    )


def _build_jump_tables(segments: DataFrame, crowd: int) -> list[DataFrame]:
    """Return the segments after 0, 1, 2, ... doublings. Once a segment reaches a root, later tables omit it.

    A finished segment may still be looked up, but only if the message halfway down joined to it in the
    previous iteration. That message then holds it in its ``via`` column, which carries it into the next join.
    """
    lookup_df = materialize(segments, "links")
    jump_tables = [lookup_df]
    is_skewed = (
        not lookup_df.groupBy("node.conv_id")
        .count()
        .filter(F.col("count") > crowd)
        .isEmpty()
    )
    while True:
        num_active, num_finished = (
            jump_tables[-1].agg(F.count("above"), F.count_if(F.isnull("above"))).first()
        )
        # Every join finishes at least one segment, unless only cycles remain.
        if not num_active or (not num_finished and len(jump_tables) > 1):
            return jump_tables
        active = jump_tables[-1].filter(F.isnotnull("above"))
        ancestors = lookup_df.select(
            F.col("node").alias("above"), F.struct("*").alias("upper")
        )
        totals = (
            (F.col(name) + coalesce_zero(f"upper.{name}")).alias(name)
            for name in _SUM_COLUMNS
        )
        if is_skewed:
            joined = look_up_in_slices(active, ancestors, "above", salt="node")
        else:
            joined = active.join(ancestors, "above", "left")
        via = F.when(F.isnull("upper.above"), F.col("upper")).alias("via")
        doubled = materialize(
            joined.select("node", "upper.above", *totals, via), "stretches"
        )
        jump_tables.append(doubled.drop("via"))
        lookup_df = jump_tables[-1].union(
            doubled.filter(F.isnotnull("via")).select("via.*").distinct()
        )
