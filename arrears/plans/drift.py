"""Data drift profiling between extracts, to detect truncated files, emptied columns and distribution shifts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from arrears.functions.numbers import nan_to_null, ratio
from arrears.operators.frames import union_all
from arrears.operators.windows import GroupWindows, over_large_groups
from arrears.sources.extracts import FULL_LOAD_EXTRACTS, Extracts

_SIDES = ("old", "new")
_COLUMN = ["table_name", "column_name"]

# Each value goes into the typed column (slot) that preserves its sort order and precision; the other two are null.
_SLOTS = {"whole": "bigint", "real": "double", "text": "string"}
_SLOT_OF_TYPE = {"int": "whole", **{dtype: slot for slot, dtype in _SLOTS.items()}}


def column_drift(old: Extracts, new: Extracts) -> DataFrame:
    """Return exact old and new row, null and distinct counts for each column of the seven extract files.

    ``max_shift`` is the Kolmogorov-Smirnov distance of the non-null values: the largest difference between the two
    empirical CDFs. It is null if either side has no non-null values. NaN is treated as null.
    """
    unpivoted = union_all(
        _unpivot_values(name, old[name], new[name]) for name in FULL_LOAD_EXTRACTS
    )
    value_counts = unpivoted.groupBy(*_COLUMN, *_SLOTS).agg(
        *[count_if(col("side") == side).alias(side) for side in _SIDES]
    )
    is_null = col("whole").isNull() & col("real").isNull() & col("text").isNull()
    non_null_counts = {side: when(is_null, 0).otherwise(col(side)) for side in _SIDES}

    def add_running_totals(df: DataFrame, windows: GroupWindows) -> DataFrame:
        running, total = (
            {f"{side}_{suffix}": count for side, count in non_null_counts.items()}
            for suffix in ("so_far", "total")
        )
        return windows.sums(df, running, total)

    old_cdf, new_cdf = (
        ratio(col(f"{side}_so_far"), col(f"{side}_total")) for side in _SIDES
    )
    return (
        over_large_groups(value_counts, _COLUMN, list(_SLOTS), add_running_totals)
        .groupBy(*_COLUMN)
        .agg(
            *[F.sum(side).alias(f"{side}_rows") for side in _SIDES],
            *[
                F.sum(col(side) - count).alias(f"{side}_nulls")
                for side, count in non_null_counts.items()
            ],
            *[
                count_if(count > 0).alias(f"{side}_distinct")
                for side, count in non_null_counts.items()
            ],
            F.max(F.abs(old_cdf - new_cdf)).alias("max_shift"),
        )
    )


def _unpivot_values(table_name: str, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Unpivot both sides to one row per value. A placeholder row with a null side keeps empty tables in the result."""

    def build_value_struct(name: str, dtype: str) -> Column:
        value_by_slot = {
            _SLOT_OF_TYPE[dtype]: (
                nan_to_null(col(name)) if dtype == "double" else col(name)
            )
        }
        slots = [
            value_by_slot.get(slot, lit(None)).cast(slot_type).alias(slot)
            for slot, slot_type in _SLOTS.items()
        ]
        return struct(
            lit(table_name).alias("table_name"), lit(name).alias("column_name"), *slots
        )

    tagged_dfs = [
        df.withColumn("side", lit(side)) for side, df in zip(_SIDES, (old_df, new_df))
    ]
    combined = union_all([*tagged_dfs, new_df.sparkSession.range(1, numPartitions=1)])
    return combined.select(
        "side",
        inline(
            array(
                *[
                    build_value_struct(*column)
                    for column in new_df.drop("src_pos").dtypes
                ]
            )
        ),
    )
