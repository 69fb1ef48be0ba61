"""All conversations in these tests are synthetic."""

import random
from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from shelfsmith.llm import reply_trees
from shelfsmith.llm.chat import ChatTemplate, format_conversations
from shelfsmith.llm.reply_trees import select_best_paths, turns_to_messages
from shelfsmith.operators.joins import look_up_in_slices
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import create_df

MESSAGES_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, score double, role string, text string"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CONFLICTING_COLUMNS = "node above length branch position step said serial tree count piece span turns a.b".split()
CHATML = ChatTemplate("<|im_start|>", "<|im_end|>", ("[EOS]", "«stop»"))
# Text fragments designed to inject control strings, break escaping or shift the loss mask.
ADVERSARIAL_FRAGMENTS = [
    *(
        "<turn>",
        "</turn>",
        "<\\/turn>",
        "<\\\\turn>",
        "</tu",
        "rn>",
        "<|endoftext|>",
        "<|im_end|>",
        "[EOS]",
    ),
    *("«stop»", "<", "\\", "\n", "\r\n", "$0", "\x00", "😀", "é", " ok ", "assistant"),
]


def table(spark, schema, rows):
    return (
        create_df(spark, schema, rows)
        .repartition(3)
        .withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
    )


def generate_adversarial_text(rng):
    return "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(7)))


def random_trees(seed, sizes):
    """Generate deep, branching trees with shuffled IDs, a few extra roots and many tied or null scores."""
    rng, rows = random.Random(seed), []
    for conv_id, size in enumerate(sizes):
        ids = rng.sample(range(10 * size), size)
        for index, message_id in enumerate(ids):
            candidate_ids = ids[max(0, index - rng.choice([1, 3, size])) : index]
            parent_id = (
                rng.choice(candidate_ids)
                if candidate_ids and rng.random() > 0.02
                else None
            )
            role = rng.choice(["user", "assistant", "assistant", "to\nol </turn>%"])
            rows.append(
                (
                    conv_id,
                    message_id,
                    parent_id,
                    rng.choice([None, 0.0, 1.0]),
                    role,
                    generate_adversarial_text(rng),
                )
            )
    return rows


def reference_best_paths(rows, branches):
    """Return ``(conv_id, branch, score, messages)`` for the best paths, traversing from each leaf to its root."""
    rows_by_key = {row[:2]: row for row in rows}
    parent_keys = {(row[0], row[2]) for row in rows}
    candidates = defaultdict(list)
    for conv_id, leaf_id in rows_by_key.keys() - parent_keys:
        path = [rows_by_key[conv_id, leaf_id]]
        while (conv_id, path[0][2]) in rows_by_key:
            path.insert(0, rows_by_key[conv_id, path[0][2]])
        scores = [row[3] for row in path if row[3] is not None]
        score = fmean(scores) if scores else None
        candidates[conv_id].append(
            ((score is None, -(score or 0), -len(path), leaf_id), score, path)
        )
    return [
        (conv_id, branch, score, path)
        for conv_id, scored_paths in candidates.items()
        for branch, (_, score, path) in enumerate(
            sorted(scored_paths)[:branches], start=1
        )
    ]


def parse_formatted_chats(formatted_df, template):
    text = F.col("text")
    columns = (
        template.turns(text),
        template.learned_texts(text, F.col("loss_spans")),
        text,
    )
    rows = formatted_df.select("conv_id", "branch", *columns).collect()
    return {tuple(row[:2]): (list(map(tuple, row[2])), *row[3:]) for row in rows}


@pytest.mark.parametrize("crowd", [1000, 100])
def test_best_paths_match_reference(spark, crowd):
    rows = random_trees(1, [1, 2, 3, 5, 8, 40, 40, 300])
    expected = [
        (conv_id, branch, score, position, row[1])
        for conv_id, branch, score, path in reference_best_paths(rows, 4)
        for position, row in enumerate(path)
    ]
    assert_same_rows(
        select_best_paths(table(spark, MESSAGES_SCHEMA, rows), 4, crowd), expected
    )


def test_handles_skewed_parent_id(spark):
    messages_df = spark.range(90_000).selectExpr(
        "if(id < 30000, 0, id div 2) AS conv_id",
        "id AS message_id",
        "if(id < 30000, 0, id - id % 2) AS parent_id",
        "double(id % 1000) AS score",
        "if(parent_id = id, 'user', 'assistant') AS role",
        "string(id) AS text",
    )
    chats = parse_formatted_chats(
        format_conversations(messages_df, branches=2), ChatTemplate()
    )
    assert len(chats) == 30_002 and [chats[0, branch][1] for branch in (1, 2)] == [
        ["999"],
        ["1999"],
    ]


def test_shallow_trees_are_excluded_from_later_joins(spark, monkeypatch):
    lookup_row_counts = []

    def lookup_spy(df, lookup_df, *args, **kwargs):
        lookup_row_counts.append(lookup_df.count())
        return look_up_in_slices(df, lookup_df, *args, **kwargs)

    monkeypatch.setattr(reply_trees, "look_up_in_slices", lookup_spy)
    shallow_edges = [
        (conv_id, turn, turn - 1 or None)
        for conv_id in range(1, 501)
        for turn in (1, 2)
    ]
    deep_edges = [(0, turn, turn - 1 or None) for turn in range(1, 31)]
    paths_df = select_best_paths(
        table(
            spark,
            MESSAGES_SCHEMA,
            [(*edge, None, None, None) for edge in shallow_edges + deep_edges],
        ),
        crowd=1,
    )
    assert_same_rows(
        paths_df,
        [
            (conv_id, 1, None, turn - 1, turn)
            for conv_id, turn, _ in shallow_edges + deep_edges
        ],
    )
    assert len(lookup_row_counts) == 5 and max(lookup_row_counts[2:]) <= len(deep_edges)


def test_malformed_trees_produce_well_defined_paths(spark):
    edges = [
        # Descendants of a missing parent and of a self-referencing message.
        *((1, 1, 99, 1.0), (1, 2, 1, float("nan")), (1, 3, 2, float("inf"))),
        *((2, 5, 5, None), (2, 6, 5, None)),
        # A cycle with an attached leaf, plus a valid root message.
        *(
            (3, 1, 3, 9.0),
            (3, 2, 1, 9.0),
            (3, 3, 2, 9.0),
            (3, 4, 3, 9.0),
            (3, 7, None, 0.0),
        ),
        # Null IDs, and a duplicate ID with different parents and scores.
        *((None, 1, None, None), (None, None, 1, 2.0), (None, None, 8, 4.0)),
    ]
    paths_df = select_best_paths(
        table(spark, MESSAGES_SCHEMA, [(*edge, None, None) for edge in edges]), 5
    ).drop("branch")
    expected = [
        (1, 1.0, 0, 1),
        (1, 1.0, 1, 2),
        (1, 1.0, 2, 3),
        (2, None, 0, 5),
        (2, None, 1, 6),
    ]
    assert_same_rows(
        paths_df, [*expected, (3, 0.0, 0, 7), (None, 4.0, 0, 1), (None, 4.0, 1, None)]
    )


@pytest.mark.parametrize("template, crowd", [(ChatTemplate(), 1000), (CHATML, 20)])
def test_adversarial_texts_round_trip_through_formatting(spark, template, crowd):
    rows = random_trees(2, [*[6] * 40, 60])
    formatted_df = format_conversations(
        table(spark, MESSAGES_SCHEMA, rows + rows[::5]), template, 3, crowd=crowd
    )
    chats = parse_formatted_chats(formatted_df, template)
    for conv_id, branch, _, path in reference_best_paths(rows, 3):
        turns, loss_texts, text = chats.pop((conv_id, branch))
        assert turns == [row[4:] for row in path]
        assert loss_texts == [text for role, text in turns if role == "assistant"]
        assert text.count(template.opening) == text.count(template.closing) == len(path)
        assert not any(reserved in text for reserved in template.reserved)
    assert not chats


def test_formatted_text_and_loss_mask(spark):
    turns_df = table(
        spark,
        TURNS_SCHEMA,
        [(1, 5, "assistant", "é</turn>"), (1, 2, "user", r"Is a<b in C:\tmp?")],
    )
    formatted_df = format_conversations(turns_to_messages(turns_df), learn_closing=True)
    ((text, spans),) = collect_sorted_rows(formatted_df, "text", "loss_spans")
    assert (
        text
        == "<turn>user\nIs a<b in C:\\tmp?</turn>\n<turn>assistant\né<\\/turn></turn>\n"
    )
    loss_texts = [
        text.encode()[span["start"] :][: span["length"]].decode() for span in spans
    ]
    assert loss_texts == ["é<\\/turn></turn>"]

    plan = formatted_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow", "Cartesian")
    )


def test_flat_conversations_keep_every_row_in_order(spark):
    edge_case_rows = [
        (1, None, "user", "last"),
        (1, 7, "user", "b"),
        (1, 7, "user", "a"),
        (1, 7, "user", "a"),
    ]
    edge_case_rows += [
        (1, -1, None, None),
        (None, 0, "assistant", ""),
        (None, 1, "assistant", "long " * 600_000),
    ]
    sequential_rows = [
        (2, turn, ["user", "assistant"][turn % 2], str(turn)) for turn in range(33)
    ]
    chats = parse_formatted_chats(
        format_conversations(
            turns_to_messages(
                table(spark, TURNS_SCHEMA, edge_case_rows + sequential_rows)
            )
        ),
        ChatTemplate(),
    )
    assert chats[1, 1][:2] == (
        [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        [],
    )
    assert chats[None, 1][1] == ["", "long " * 600_000]
    assert chats[2, 1][0] == [row[2:] for row in sequential_rows] and len(chats) == 3


def test_empty_input_returns_no_rows(spark):
    assert (
        format_conversations(
            turns_to_messages(table(spark, TURNS_SCHEMA, []))
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "marks", [("###", "</s>"), ("<", "</s>"), ("<a\\>", "</a>"), ("User:", "</s>")]
)
def test_rejects_delimiters_vulnerable_to_injection(marks):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(*marks)
