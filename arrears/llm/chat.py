"""Convert conversations to training examples by prefix-target expansion, using only Spark SQL functions.

Each assistant turn becomes one example: all earlier turns are its context, and the loss is computed only on that
reply. A turn is formatted as ``<|turn|>role<|text|>text<|end|>``.

Input is escaped to prevent control token injection. A backslash is inserted after the first character of anything that
looks like a control token of this template or of the common ``<s>[INST]`` one. Strings that already have backslashes
there get one more, so removing one always restores the original. All other text is unchanged.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    inline,
    lead,
    left,
    length,
    lit,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from arrears.llm.corpus import text_or_empty
from arrears.settings import SHUFFLE_PARTITIONS

TURN = "<|turn|>"
TEXT = "<|text|>"
END = "<|end|>"
ASSISTANT = "assistant"

# Chunk size for spreading a conversation's examples across tasks. Their total size is quadratic in the turn count.
_EXAMPLES_PER_TASK = 16

_CONTROL_OPENER = r"(<(?=\\*+(?:\||/?s>))|\[(?=\\*+/?INST\]))"


def escape(text: Column) -> Column:
    return regexp_replace(text, _CONTROL_OPENER, r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, _CONTROL_OPENER + r"\\", "$1")


def prefix_examples(turns: DataFrame, keep_tail: bool = False) -> DataFrame:
    """Return one training example per assistant turn in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Each example has ``conv_id``, ``n_turns``, ``text``, the loss mask as ``loss_start`` and ``loss_length`` in code
    points, and ``is_whole``, which is true if it covers the entire conversation. With ``keep_tail``, a conversation
    that does not end with a reply also produces a full-conversation example with an empty mask.

    A null role or text is treated as empty. Turns are ordered by ``turn`` with nulls last, then by role and text;
    duplicate rows count as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input produces no examples. A conversation must fit in one row, as its last example contains it.
    """
    conversations = _format_transcripts(turns, keep_tail).filter(size("targets") > 0)
    is_long = size("targets") > _EXAMPLES_PER_TASK
    chunk_start = explode(sequence(lit(1), size("targets"), lit(_EXAMPLES_PER_TASK)))
    chunks = conversations.filter(is_long).withColumn("first", chunk_start)
    chunks = chunks.withColumn(
        "targets", F.slice("targets", col("first"), _EXAMPLES_PER_TASK)
    )
    chunks = chunks.withColumn(
        "transcript", left("transcript", element_at("targets.end", -1))
    )
    chunks = chunks.repartition(
        SHUFFLE_PARTITIONS.of(turns.sparkSession), "conv_id", "first"
    ).drop("first")
    examples = (
        conversations.filter(~is_long)
        .union(chunks)
        .select("conv_id", "transcript", inline("targets"))
    )
    text = left("transcript", "end").alias("text")
    return examples.select(
        "conv_id", "n_turns", text, "loss_start", "loss_length", "is_whole"
    )


def trained_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(substr("text", col("loss_start") + 1, "loss_length"))


def parse_turns(text: Column | str) -> Column:
    """Parse a formatted example into an array of turns, each with its unescaped ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(TURN) + 1)), re.escape(TEXT))
        return struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return transform(array_remove(split(text, re.escape(END)), ""), parse_turn)


def _format_transcripts(turns: DataFrame, keep_tail: bool) -> DataFrame:
    """Build one ``transcript`` per conversation, with ``targets`` marking where each of its examples ends."""
    turns = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    turns = turns.select(
        "conv_id",
        row_number().over(turn_window).cast("long").alias("n_turns"),
        lead("role").over(turn_window).isNull().alias("is_whole"),
        (col("role") == ASSISTANT).alias("is_reply"),
        escape(col("role")).alias("role"),
        escape(col("text")).alias("text"),
    )
    turns = turns.withColumn(
        "written", concat(lit(TURN), "role", lit(TEXT), "text", lit(END))
    )
    turns = turns.withColumn(
        "end",
        F.sum(length("written")).over(Window.partitionBy("conv_id").orderBy("n_turns")),
    )
    loss_length = when(col("is_reply"), length("text")).otherwise(0).cast("long")
    loss_start = col("end") - len(END) - loss_length
    target = struct(
        "n_turns",
        "end",
        loss_start.alias("loss_start"),
        loss_length.alias("loss_length"),
        "is_whole",
    )
    is_target = col("is_reply") | (col("is_whole") & lit(keep_tail))
    return turns.groupBy("conv_id").agg(
        array_join(
            sort_array(collect_list(struct("n_turns", "written")))["written"], ""
        ).alias("transcript"),
        sort_array(collect_list(when(is_target, target))).alias("targets"),
    )
