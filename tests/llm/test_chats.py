"""Test chat snapshot deduplication against a brute-force comparison of all conversations."""

import random
import re

from tests.llm.corpus import text, with_conflicting_columns
from tests.support.compare import to_sorted_tuples
from wirewatch.llm.chats import ChatTemplate, format_chats
from wirewatch.sources.tables import create_local_dataframe

# All chat turns in this file are synthetic.
SIMPLE_TEMPLATE = ChatTemplate("[", ":", "]")


def log(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, schema).repartition(3)
    )


def test_keeps_only_maximal_conversations_without_python_udfs(spark, plans):
    rng = random.Random(3)
    turns = [
        (role, message) for role in ("user", "assistant") for message in ("yes", "no")
    ]
    chats = [tuple(rng.choices(turns, k=rng.randint(1, 4))) for _ in range(200)]
    rows = [
        (conv_id, conv_id % 3 + turn_index * 700, *turn)
        for conv_id, chat in enumerate(chats)
        for turn_index, turn in enumerate(chat)
    ]
    expected = [
        (
            chats.index(chat),
            0,
            len(chat),
            chats.count(chat),
            "".join(f"[{r}:{t}]" for r, t in chat),
        )
        for chat in set(chats)
        if not any(other != chat and other[: len(chat)] == chat for other in chats)
    ]
    formatted_df = format_chats(log(spark, rows + rows[::5]), SIMPLE_TEMPLATE)
    assert to_sorted_tuples(formatted_df) == sorted(expected)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", plans(formatted_df)
    )


def test_handles_nulls_tied_turns_and_long_texts(spark):
    long_text = text("long", 100_000)
    rows = [
        (1, None, "assistant", "last"),
        (1, 7, None, None),
        (None, 0, "user", "lost"),
    ]
    rows += [
        (2, 0, "user", "a"),
        (2, 0, "user", "b"),
        (3, 5, "user", "b"),
        (3, 5, "user", "a"),
    ]
    rows += [(4, 0, "user", long_text), (5, 0, "user", long_text + "!")]
    chat_with_nulls, chat_with_ties, *long_chats = to_sorted_tuples(
        format_chats(log(spark, rows))
    )
    assert (
        chat_with_nulls[4]
        == "<|im_start|>unknown\n<|im_end|>\n<|im_start|>assistant\nlast<|im_end|>\n"
    )
    assert chat_with_ties[:4] == (2, 0, 2, 2)
    assert [(row[0], long_text in row[4]) for row in long_chats] == [
        (4, True),
        (5, True),
    ]


def test_splits_long_conversation_into_parts(spark):
    rows = [
        (size, turn, "user", str(turn)) for size in (1500, 2500) for turn in range(size)
    ]
    parts = to_sorted_tuples(format_chats(log(spark, rows), SIMPLE_TEMPLATE))
    assert [row[:3] for row in parts] == [(2500, part, 2500) for part in range(3)]
    assert "".join(row[4] for row in parts) == "".join(
        f"[user:{turn}]" for turn in range(2500)
    )


def test_handles_empty_input(spark):
    assert format_chats(log(spark, [])).collect() == []
