"""Format conversations as training texts with a loss mask, using only built-in Spark functions.

The best paths of each reply tree are selected from ids alone. The texts are then shuffled once, to the task
that formats their conversation. Only skewed trees are first partitioned by message.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsmith.llm.reply_trees import SKEW_THRESHOLD, select_best_paths
from shelfsmith.sources.workspace import materialize

_PATH_COLUMNS = ["conv_id", "branch", "score"]


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn: ``opening``, the URL-encoded role, a newline, the text, ``closing`` and a newline.

    The two delimiters and the ``reserved`` strings are control strings. To prevent injection, any occurrence
    in a text is escaped with a backslash after its first character. An occurrence that already has backslashes
    there gets one more, so escaping is reversible. All other text is unchanged.
    """

    opening: str = "<turn>"
    closing: str = "</turn>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self._controls}
        suffixes = [control[1:] for control in self._controls]
        if (
            not all(suffixes)
            or "\\" in "".join(self._controls)
            or first_chars & set("".join(suffixes))
        ):
            raise ValueError(
                "control strings need two characters, no backslash, and no start inside any"
            )
        if any(char.isalnum() or char in "%+-_.*\n" for char in first_chars):
            raise ValueError(
                "a control string must start with a sign that no encoded role can hold"
            )

    def escape(self, text: Column) -> Column:
        """A text without any control string."""
        patterns = (
            rf"\Q{control[0]}\E(?=\\*+\Q{control[1:]}\E)" for control in self._controls
        )
        return self._replace(text, "", "|".join(patterns), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to recover the original text."""
        patterns = (
            rf"(?<=\Q{control[0]}\E)\\(?=\\*+\Q{control[1:]}\E)"
            for control in self._controls
        )
        return self._replace(text, "\\", "|".join(patterns), "")

    def turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of ``role`` and ``text`` structs."""

        def parse_turn(turn: Column) -> Column:
            body = F.substring_index(turn, self.closing, 1)
            text = self.unescape(F.substr(body, F.instr(turn, "\n") + 1))
            return F.struct(
                F.url_decode(F.substring_index(turn, "\n", 1)).alias("role"),
                text.alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(formatted, rf"\Q{self.opening}\E"), ""), parse_turn
        )

    def learned_texts(self, formatted: Column, spans: Column) -> Column:
        """Return the unescaped text of each loss span in a formatted conversation."""

        def extract_spans(data: Column) -> Column:
            return F.transform(
                spans,
                lambda span: F.substr(data, span.start + 1, span.length).cast("string"),
            )

        # Wrap the bytes in an array so the cast is evaluated once rather than once per span.
        span_texts = F.flatten(
            F.transform(F.array(formatted.cast("binary")), extract_spans)
        )
        return F.transform(span_texts, self.unescape)

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.opening, self.closing, *self.reserved

    def _replace(
        self, text: Column, after_first_char: str, pattern: str, replacement: str
    ) -> Column:
        # A substring search is much faster than the regex and rules out most texts.
        prefixes = sorted({control[0] + after_first_char for control in self._controls})
        may_match = reduce(or_, map(text.contains, prefixes))
        return F.when(
            may_match, F.regexp_replace(text, pattern, replacement)
        ).otherwise(text)


def format_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    branches: int = 1,
    loss_roles: Sequence[str] = ("assistant",),
    learn_closing: bool = False,
    crowd: int = SKEW_THRESHOLD,
) -> DataFrame:
    """Return ``conv_id``, ``branch``, ``score``, ``text`` and ``loss_spans`` per path of ``select_best_paths``.

    Messages also need a ``role`` and a ``text``; ``turns_to_messages`` builds them from a flat table. The spans
    give the zero-based ``start`` and ``length``, in UTF-8 bytes, of the escaped texts of the ``loss_roles``. With
    ``learn_closing`` they include the closing delimiter, which teaches a model to stop.

    A null role or text is treated as empty, and an empty text still produces a turn with a span. Texts are never
    truncated, so each formatted path must fit in one task, though its whole tree need not. Trees with more than
    ``crowd`` rows are treated as skewed and split across tasks. Duplicate ids resolve to the minimum (role, text).
    Other columns are ignored, and empty input gives empty output.
    """
    content = F.struct(
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    ).alias("said")
    steps = select_best_paths(messages, branches, crowd).withColumn(
        "step", F.struct("branch", "score", "position")
    )
    combined_df = messages.select("conv_id", "message_id", content).unionByName(
        steps, allowMissingColumns=True
    )

    def format_paths(df: DataFrame) -> DataFrame:
        by_message = df.groupBy("conv_id", "message_id")
        by_message = by_message.agg(
            F.min("said").alias("said"), F.collect_list("step").alias("steps")
        )
        turns = by_message.select("conv_id", F.inline("steps"), "said.*")
        return _concat_turns(turns, template, loss_roles, learn_closing)

    skewed_keys = (
        messages.groupBy(F.col("conv_id").alias("tree"))
        .count()
        .filter(F.col("count") > crowd)
    )
    skewed_keys = materialize(skewed_keys, "crowded_trees")
    if skewed_keys.isEmpty():
        return format_paths(combined_df.repartition("conv_id"))
    regular_df, skewed_df = (
        combined_df.join(skewed_keys, F.equal_null("conv_id", "tree"), how)
        for how in ("anti", "semi")
    )
    return format_paths(regular_df.repartition("conv_id")).union(
        format_paths(skewed_df)
    )


def _concat_turns(
    turns: DataFrame,
    template: ChatTemplate,
    loss_roles: Sequence[str],
    learn_closing: bool,
) -> DataFrame:
    header = F.concat(F.lit(template.opening), F.url_encode("role"), F.lit("\n"))
    formatted_turn = F.concat(
        header, template.escape(F.col("text")), F.lit(template.closing + "\n")
    )
    excluded_bytes = 1 if learn_closing else 1 + len(template.closing.encode())
    body_bytes = F.octet_length("piece") - F.octet_length(header)
    end = F.sum(F.octet_length("piece")).over(
        Window.partitionBy(*_PATH_COLUMNS).orderBy("position")
    )
    span = F.struct(
        (end - body_bytes).alias("start"),
        (body_bytes - excluded_bytes).cast("long").alias("length"),
    )
    return (
        turns.withColumn("piece", formatted_turn)
        .withColumn("span", F.when(F.col("role").isin(*loss_roles), span))
        .groupBy(_PATH_COLUMNS)
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "piece", "span"))).alias(
                "turns"
            )
        )
        .withColumns(
            {
                "text": F.concat_ws("", "turns.piece"),
                "loss_spans": F.array_compact("turns.span"),
            }
        )
        .drop("turns")
    )
