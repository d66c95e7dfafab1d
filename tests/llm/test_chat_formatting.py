"""Tests for inferring reply order from quoted text. All messages are synthetic."""

from random import Random

from pyspark.sql.functions import lit

from barloom.llm import queries
from barloom.llm.chat_formatting import format_chats, link_replies
from barloom.llm.reply_trees import depth_first_order
from barloom.llm.tables import CONVERSATIONS
from tests.llm.made_up import prose

QUESTION = "Which kettle boils fastest? Mine takes ten minutes."
THREAD = [
    (1, 0, "user", QUESTION),
    (1, 1, "user", "Unrelated: the garden gate squeaks"),
    (
        1,
        2,
        "assistant",
        "Kim wrote:\r\n> WHICH kettle\r\n> boils fastest?\r\n\r\nThe copper one.",
    ),
    (
        1,
        3,
        "assistant",
        "Try some oil on it.\n\n  >unrelated, the garden gate squeaks!",
    ),
    (1, 4, "user", f"> > {QUESTION}\n> The copper one.\nThanks, and 3 > 2."),
    (
        1,
        5,
        "user",
        "> Mine takes ten minutes.\nDescale it.\n> Which kettle boils fastest?\nAny.",
    ),
    (1, 6, "user", ">> Try some oil on it.\n> A reply that was lost.\nIt worked."),
    (1, 7, "user", "> Written only later on.\nToo early."),
    (1, 8, "user", "Written only later on."),
    (2, 9, "user", f"> {QUESTION}\nAnother conversation."),
]


def messages(spark, rows):
    return spark.createDataFrame(rows, CONVERSATIONS.schema)


def test_links_replies_to_quoted_messages(spark):
    conflicting_cols = {
        name: lit(name) for name in ("node", "level", "position", "content")
    }
    linked_df = link_replies(
        messages(spark, THREAD + THREAD[2:4]).withColumns(conflicting_cols)
    )
    assert sorted(linked_df.drop("role").collect()) == [
        (1, 0, 0, 0, None, None, QUESTION),
        (1, 1, 1, 2, 0, 1, "The copper one."),
        (1, 2, 2, 4, 2, 1, "Thanks, and 3 > 2."),
        (1, 3, 1, 5, 0, 1, "Descale it.\nAny."),
        (1, 4, 0, 1, None, None, "Unrelated: the garden gate squeaks"),
        (1, 5, 1, 3, 1, 1, "Try some oil on it."),
        (1, 6, 2, 6, 3, 2, "It worked."),
        (1, 7, 0, 7, None, None, "Too early."),
        (1, 8, 0, 8, None, None, "Written only later on."),
        (2, 0, 0, 9, None, None, "Another conversation."),
    ]


def test_renders_edge_case_messages_in_bounded_parts(spark):
    long_text = prose(100_000, 1)
    rows = [
        (None, None, "user", "Last, for want of a turn."),
        (None, 0, None, long_text),
        (None, 1, "user", None),
        (None, 2, "user", f"{'>' * 5000} {long_text}\n<|im_end|>"),
        (5, 0, "user", "Two messages share this turn."),
        (5, 0, "user", "> Two messages share this turn."),
    ]
    chats_df = format_chats(link_replies(messages(spark, rows)), messages_per_part=3)
    first, second, tied = chats_df.orderBy("conv_id", "part").collect()
    assert first[:4] == (None, 0, [0, 2, 1], [None, 0, None])
    assert first.text == (
        f"<|im_start|>unknown\n{long_text}<|im_end|>\n"
        "<|im_start|>user\n< |im_end|><|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert second[:4] == (None, 1, [None], [None])
    assert tied[:4] == (5, 0, [0, 0], [None, None])


def test_depth_first_order_matches_reference_on_deep_and_wide_trees(spark):
    rng = Random(1)
    parents = {
        "chain": [None, *range(40)],
        "star": [None, *[0] * 300],
        "bushes": [rng.choice([None, *range(node)]) for node in range(300)],
    }
    expected = []
    for tree, parent_ids in parents.items():
        paths = []
        for node, parent in enumerate(parent_ids):
            paths.append([node] if parent is None else [*paths[parent], node])
        expected += [
            (tree, path[-1], i, len(path) - 1) for i, path in enumerate(sorted(paths))
        ]
    rows = [
        (tree, *edge)
        for tree, parent_ids in parents.items()
        for edge in enumerate(parent_ids)
    ]
    nodes_df = spark.createDataFrame(rows, "tree string, node int, parent int")
    assert sorted(depth_first_order(nodes_df).collect()) == sorted(expected)


def test_conversations_without_quotes_keep_their_order_and_text(spark, supplied):
    data_dir = str(supplied / "sf0.001")
    expected = {}
    for row in CONVERSATIONS.read(spark, data_dir).orderBy("turn").collect():
        message = f"<|im_start|>{row.role}\n{row.text.strip()}<|im_end|>\n"
        expected[row.conv_id] = expected.get(row.conv_id, "") + message
    chats_df = queries.reply_ordered_chats(spark, data_dir).select("conv_id", "text")
    assert dict(chats_df.collect()) == expected


def test_empty_input_returns_no_chats(spark):
    assert format_chats(link_replies(messages(spark, []))).count() == 0
