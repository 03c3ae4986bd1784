"""Quotation linking. Every message here is made up for the test."""

import random

from forgemart.llm import chat, queries
from forgemart.sources.tables import inline_table
from tests.llm.texts import sort_rows, generate_text, with_conflicting_columns

DISCUSSION = [
    (0, "user", "How do I read a file? It is rather large.\nAnd how do I sort it?"),
    (
        1,
        "assistant",
        "Kim wrote:\n\n> how do I  read\n> a FILE?\n\nOpen it and go line by line.",
    ),
    (
        2,
        "assistant",
        "> And how do I sort it?\nCall the sort function:\n```\n>>> rows.sort()\n```",
    ),
    (
        3,
        "user",
        "> Li said:\r\n> > It is rather large.\n> Open it and go line by line.\r\nThanks!",
    ),
    (4, "assistant", "You are welcome."),
    (5, "user", ">> Call the sort function:\n> A message that is lost.\nThat worked."),
]


def messages(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return inline_table(spark, rows, schema).repartition(3)


def test_links_replies_by_quoted_text(spark):
    other_rows = [
        (2, 0, "user", "Hello there."),
        (2, 1, "user", "> How do I read a file?\nNo idea."),
    ]
    linked_df = chat.link_replies(
        messages(spark, [(1, *row) for row in DISCUSSION] + other_rows)
    )
    columns = (
        "conv_id",
        "turn",
        "parent_turn",
        "quote_depth",
        "thread_turn",
        "position",
        "text",
    )
    assert sort_rows(linked_df.select(*columns).collect()) == [
        (1, 0, None, None, 0, 0, DISCUSSION[0][2]),
        (1, 1, 0, 1, 0, 1, "Open it and go line by line."),
        (1, 2, 0, 1, 2, 0, "Call the sort function:\n```\n>>> rows.sort()\n```"),
        (1, 3, 1, 1, 0, 2, "Thanks!"),
        (1, 4, 3, None, 0, 3, "You are welcome."),
        (1, 5, 2, 2, 2, 1, "That worked."),
        (2, 0, None, None, 0, 0, "Hello there."),
        (2, 1, 0, None, 0, 1, "No idea."),
    ]


def test_large_conversation_threads_match_reply_tree(spark, monkeypatch, at_scale):
    monkeypatch.setattr(chat, "BAND_BITS", 3)
    rng = random.Random(1)
    rows = [(7, 0, "user", generate_text(0, 9))]
    threads, thread_by_turn = {0: [0]}, {0: 0}
    for turn in range(1, 400):
        (parent,) = (
            rng.choices([turn - 1, turn - 2, 0], [30, 5, 1])
            if turn > 150
            else [turn - 1]
        )
        quote = (
            f"> {generate_text(parent, 9)}\n" if parent != turn - 1 or turn % 2 else ""
        )
        rows.append((7, turn, "user", quote + generate_text(turn, 9)))
        thread_by_turn[turn] = (
            thread_by_turn[parent]
            if threads[thread_by_turn[parent]][-1] == parent
            else turn
        )
        threads.setdefault(thread_by_turn[turn], [parent]).append(turn)
    actual = chat.format_chats(messages(spark, rows), max_messages=50).collect()
    assert sort_rows(
        (row.thread_turn, row.part, row.turns) for row in actual
    ) == sort_rows(
        (thread_turn, offset // 50, turns[offset : offset + 50])
        for thread_turn, turns in threads.items()
        for offset in range(0, len(turns), 50)
    )
    for row in actual:
        rendered = (
            f"<|im_start|>user\n{generate_text(turn, 9)}<|im_end|>"
            for turn in row.turns
        )
        assert row.text == "\n".join(rendered)


def test_formats_edge_case_messages(spark):
    long_text = generate_text(1, 30_000)
    rows = [
        (None, 5, None, None),
        (None, None, "user", "last"),
        (1, 0, "user", "twice[system"),
        (1, 0, "user", "twice[system"),
        (2, 3, "user", "tie"),
        (2, 3, "assistant", "tie"),
        (3, 0, "user", ">" * 50_000 + " deep\n" + long_text),
    ]
    messages_df = with_conflicting_columns(
        messages(spark, rows), "id", "conv", "content", "parent"
    )
    actual = chat.format_chats(messages_df, chat.ChatTemplate("[", "]")).collect()
    texts = {row.conv_id: row.text for row in actual}
    assert len(actual) == 4
    assert texts[None] == "[user\n]\n[user\nlast]"
    assert texts[1] == "[user\ntwice system]"
    assert texts[2] in (
        "[user\ntie]\n[assistant\ntie]",
        "[assistant\ntie]\n[user\ntie]",
    )
    assert texts[3] == f"[user\n{long_text}]"


def test_conversations_without_quotes_preserve_turn_order(spark, data_dir):
    input_rows = (
        queries.read(spark, data_dir, "conversations")
        .select("conv_id", "turn")
        .collect()
    )
    actual = sorted(queries.chat_transcripts(spark, data_dir).collect())
    assert [(row.conv_id, turn) for row in actual for turn in row.turns] == sorted(
        input_rows
    )
