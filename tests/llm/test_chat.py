"""Tests for chat formatting. All conversations are synthetic."""

import re

from pyspark.sql.functions import col

from arrears.llm.chat import (
    escape,
    parse_turns,
    prefix_examples,
    trained_text,
    unescape,
)
from tests.frames import make_df, collect_rows
from tests.llm.made_up import generate_text, with_clashing_columns, words

CONTROL_TOKENS = ["<|turn|>", "<|text|>", "<|end|>", "<s>", "</s>", "[INST]", "[/INST]"]


def make_turns_df(spark, rows):
    return with_clashing_columns(
        make_df(
            spark, "conv_id long, turn long, role string, text string", rows
        ).repartition(2)
    )


def collect_parsed_examples(examples_df):
    rows = collect_rows(
        examples_df.orderBy("conv_id", "n_turns"),
        "conv_id",
        parse_turns("text"),
        trained_text(),
        "is_whole",
    )
    return [
        (conv_id, [tuple(turn) for turn in turns], *rest)
        for conv_id, turns, *rest in rows
    ]


def test_each_reply_yields_one_example_with_only_that_reply_trainable(spark):
    rows = [
        (1, 3, "assistant", "né"),
        (1, 0, "user", "\N{ROCKET}"),
        (1, 2, "user", "<s>"),
        (1, 1, "assistant", "hi"),
    ]
    first = "<|turn|>user<|text|>\N{ROCKET}<|end|><|turn|>assistant<|text|>hi<|end|>"
    second = (
        first + "<|turn|>user<|text|><\\s><|end|><|turn|>assistant<|text|>né<|end|>"
    )
    examples_df = prefix_examples(
        make_turns_df(spark, [*rows, (1, 4, "user", "bye"), (2, 0, "user", "anyone?")])
    )
    assert sorted(collect_rows(examples_df)) == [
        (1, 2, first, first.index("hi"), 2, False),
        (1, 4, second, second.index("né"), 2, False),
    ]
    assert "Python" not in examples_df._jdf.queryExecution().executedPlan().toString()


def test_escaping_covers_all_control_tokens_and_round_trips(spark):
    texts = words(
        0, 3000, [*CONTROL_TOKENS, *"<|\\[]/s>$ ", "INST]", "<\\", "[\\"], longest=7
    )
    escaped_df = make_df(
        spark, "text string", [(text,) for text in [*texts, "a < b[0] \\ c"]]
    ).select(escape(col("text")))
    escaped, restored = zip(
        *collect_rows(escaped_df.toDF("text"), "text", unescape(col("text")))
    )
    assert list(restored[:-1]) == texts
    assert escaped[-1] == "a < b[0] \\ c"
    assert not any(
        re.search("|".join(map(re.escape, CONTROL_TOKENS)), text) for text in escaped
    )


def test_handles_nulls_ties_duplicates_and_unanswered_turns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, "assistant", None),
        (1, 1, "assistant", None),
        (2, 0, None, "<|end|>"),
        (None, 0, "assistant<|text|>", ""),
    ]
    prefix = [("user", "a"), ("user", "b"), ("assistant", "")]
    assert collect_parsed_examples(
        prefix_examples(make_turns_df(spark, rows), keep_tail=True)
    ) == [
        (None, [("assistant<|text|>", "")], "", True),
        (1, prefix, "", False),
        (1, [*prefix, ("assistant", "")], "", False),
        (1, [*prefix, ("assistant", ""), ("user", "last")], "", True),
        (2, [("", "<|end|>")], "", True),
    ]


def test_long_conversation_keeps_all_examples_when_split_across_tasks(spark):
    messages = [
        (
            ("user", "assistant")[turn % 2],
            generate_text(turn, 30_000 if turn == 97 else 5),
        )
        for turn in range(100)
    ]
    examples_df = prefix_examples(
        make_turns_df(
            spark, [(7, turn, *message) for turn, message in enumerate(messages)]
        )
    )
    assert collect_parsed_examples(examples_df) == [
        (7, messages[:count], messages[count - 1][1], count == 100)
        for count in range(2, 101, 2)
    ]


def test_empty_input_returns_no_examples(spark):
    assert collect_rows(prefix_examples(make_turns_df(spark, []), keep_tail=True)) == []
