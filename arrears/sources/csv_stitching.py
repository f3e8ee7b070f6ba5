"""Read multiline CSV records while keeping files splittable across tasks.

Whether a line starts inside a quoted field depends on all preceding lines. Each split is therefore evaluated for both
initial quote states, and a summary with one row per split determines which state applies.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lag,
    last,
    lead,
    lit,
    max_by,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from arrears.functions.csv_fields import leaves_quote_open
from arrears.operators.joins import broadcast_if_small
from arrears.sources.file_order import stage_splits
from arrears.sources.scratch import materialize

_SPLIT_KEYS = ["file_path", "_start", "_split"]

# Maps each quote state column to the initial state it assumes. A column is true if the row ends inside quotes.
_INITIAL_QUOTE_STATES = {"from_outside": False, "from_inside": True}


class UnclosedQuoteError(Exception):
    """A file ends within a quoted field."""


def stitched_records(spark: SparkSession, path: str) -> DataFrame:
    """Return non-blank records as ``value``, staged like :func:`stage_splits`. Quoted line breaks are preserved."""
    line = col("value")
    lines = stage_splits(spark.read.text(path, lineSep="\n")).withColumns(
        {
            "from_outside": leaves_quote_open(line),
            "from_inside": leaves_quote_open(concat(lit('"'), line)),
        }
    )
    split_window = Window.partitionBy("_split").orderBy("_row_id")
    lines = _accumulate_quote_state(lines, split_window)
    for state_col, initial_state in _INITIAL_QUOTE_STATES.items():
        lines = lines.withColumn(
            f"continues_{state_col}",
            lag(state_col, default=initial_state).over(split_window),
        )
        starts_record = ~col(f"continues_{state_col}") & ~is_blank(line)
        lines = lines.withColumn(
            f"records_{state_col}", count_if(starts_record).over(split_window)
        )

    lines = lines.join(broadcast_if_small(_compute_split_entry_states(lines)), "_split")
    record_key = struct(
        "_start", "_split", _select_by_entry_state("records_").alias("_row_id")
    )
    lines = lines.select(
        "file_path",
        when(_select_by_entry_state("records_") > 0, record_key)
        .otherwise(col("earlier_record"))
        .alias("record"),
        struct("_start", "_row_id", "value").alias("line"),
        (_select_by_entry_state("continues_") | _select_by_entry_state("")).alias(
            "is_part"
        ),
    )
    single_line_records = lines.filter(
        ~col("is_part") & ~is_blank(col("line.value"))
    ).select("file_path", "record", "line.value")
    multiline_value = array_join(sort_array(collect_list("line"))["value"], "\n")
    records = single_line_records.union(
        lines.filter("is_part").groupBy("file_path", "record").agg(multiline_value)
    )
    return records.select(
        "file_path", "record.*", regexp_replace(line, r"\r\z", "").alias("value")
    )


def is_blank(line: Column) -> Column:
    return btrim(line, lit(" \t\r")) == ""


def _accumulate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert per-row quote state transitions into cumulative states over ``window``.

    Each row preserves the state, toggles it, or resets it to a fixed value. The cumulative state is therefore the
    last reset value, inverted once for each toggle since.
    """
    from_outside, from_inside = map(col, _INITIAL_QUOTE_STATES)
    df = df.withColumn(
        "flipped", count_if(from_outside & ~from_inside).over(window) % 2 == 1
    )
    base_state = last(
        when(from_outside == from_inside, from_outside != col("flipped")),
        ignorenulls=True,
    ).over(window)
    states = {
        name: coalesce(base_state, lit(initial)) != col("flipped")
        for name, initial in _INITIAL_QUOTE_STATES.items()
    }
    return df.withColumns(states).drop("flipped")


def _select_by_entry_state(prefix: str) -> Column:
    return when(col("enters_inside"), col(f"{prefix}from_inside")).otherwise(
        col(f"{prefix}from_outside")
    )


def _compute_split_entry_states(lines: DataFrame) -> DataFrame:
    """Return whether each split starts inside quotes (``enters_inside``) and the ``earlier_record`` it continues."""
    aggregates = [
        max_by(name, "_row_id").alias(name)
        for state_col in _INITIAL_QUOTE_STATES
        for name in (state_col, f"records_{state_col}")
    ]
    file_window = Window.partitionBy("file_path").orderBy("_start")
    splits = _accumulate_quote_state(
        lines.groupBy(*_SPLIT_KEYS).agg(*aggregates), file_window
    )
    splits = splits.withColumn(
        "enters_inside", lag("from_outside", default=False).over(file_window)
    )
    last_record = when(
        _select_by_entry_state("records_") > 0,
        struct("_start", "_split", _select_by_entry_state("records_").alias("_row_id")),
    )
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn(
        "earlier_record", last(last_record, ignorenulls=True).over(preceding_window)
    )
    splits = materialize(
        splits.withColumn("is_last", lead("_start").over(file_window).isNull())
    )
    unclosed_split = splits.filter("is_last AND from_outside").first()
    if unclosed_split:
        raise UnclosedQuoteError(
            f"{unclosed_split.file_path} ends within a quoted field."
        )
    return splits.select("_split", "enters_inside", "earlier_record")
