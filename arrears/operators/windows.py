"""Window functions over ordered groups, including groups that are too large for one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from arrears.operators.joins import null_safe_join
from arrears.operators.skew import HotKeys
from arrears.settings import SHUFFLE_PARTITIONS
from arrears.sources.scratch import materialize

Amounts = Mapping[str, Column]

_SLICE = "_slice"


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


class GroupWindows:
    """Window functions for groups that each fit in one task."""

    def __init__(self, keys: Sequence[str], order_by: Sequence[Column | str]):
        self._within = Window.partitionBy(*keys).orderBy(*order_by)

    def sums(
        self, df: DataFrame, running: Amounts, total: Amounts | None = None
    ) -> DataFrame:
        """Add sums of non-null amounts: ``running`` through the current row, ``total`` over the whole group."""
        columns = {
            name: F.sum(amount).over(_cumulative_frame(self._within))
            for name, amount in running.items()
        }
        columns |= {
            name: F.sum(amount).over(_unbounded_frame(self._within))
            for name, amount in (total or {}).items()
        }
        return df.withColumns(columns)

    def numbered(
        self, df: DataFrame, name: str, out_of: str | None = None
    ) -> DataFrame:
        """Add the 1-based row number within each group, and optionally the group size as ``out_of``."""
        return self.sums(df, {name: lit(1)}, {out_of: lit(1)} if out_of else None)

    def previous(self, df: DataFrame, name: str, *columns: str) -> DataFrame:
        """Add a struct of the previous row's columns; null for a group's first row."""
        return df.withColumn(name, lag(struct(*columns)).over(self._within))

    def following(self, df: DataFrame, name: str, *columns: str) -> DataFrame:
        """Add a struct of the next row's columns; null for a group's last row."""
        return df.withColumn(name, lead(struct(*columns)).over(self._within))


class _SlicedWindows(GroupWindows):
    """Window functions for groups that are range-partitioned into consecutive slices.

    Each function is computed per slice, then corrected with aggregates from the group's other slices. Only a
    slice's first and last groups can cross its boundaries, so the broadcast corrections have at most
    two rows per shuffle partition.
    """

    def __init__(
        self,
        sliced_df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
    ):
        super().__init__([_SLICE, *keys], order_by)
        self._sliced = sliced_df
        self._piece = [_SLICE, *keys]
        self._position = struct(*order_by)
        self._across = Window.partitionBy(*keys).orderBy(_SLICE)

    def sums(
        self, df: DataFrame, running: Amounts, total: Amounts | None = None
    ) -> DataFrame:
        amounts = {**running, **(total or {})}
        frames = {
            name: (
                _cumulative_frame(self._across)
                if name in running
                else _unbounded_frame(self._across)
            )
            for name in amounts
        }
        offsets = struct(
            *[
                (F.sum(name).over(frame) - col(name)).alias(name)
                for name, frame in frames.items()
            ]
        )
        carries = self._carries(
            df, [F.sum(amount).alias(name) for name, amount in amounts.items()], offsets
        )
        corrected = {
            name: col(name) + coalesce(col("_carry")[name], lit(0)) for name in amounts
        }
        return self._correct(
            super().sums(self._placed(df), running, total), carries, corrected
        )

    def previous(self, df: DataFrame, name: str, *columns: str) -> DataFrame:
        last_row = max_by(struct(*columns), self._position).alias(name)
        carries = self._carries(df, [last_row], lag(name).over(self._across))
        partial_df = super().previous(self._placed(df), name, *columns)
        return self._correct(partial_df, carries, {name: coalesce(name, "_carry")})

    def following(self, df: DataFrame, name: str, *columns: str) -> DataFrame:
        first_row = min_by(struct(*columns), self._position).alias(name)
        carries = self._carries(df, [first_row], lead(name).over(self._across))
        partial_df = super().following(self._placed(df), name, *columns)
        return self._correct(partial_df, carries, {name: coalesce(name, "_carry")})

    def _placed(self, df: DataFrame) -> DataFrame:
        """Assign each slice its own partition, avoiding hash collisions. Later windows reuse this partitioning."""
        num_partitions = SHUFFLE_PARTITIONS.of(df.sparkSession)
        return df.repartitionById(num_partitions, _SLICE) if df is self._sliced else df

    def _carries(self, df: DataFrame, aggs: list[Column], carry: Column) -> DataFrame:
        spans_slices = (count("*").over(_unbounded_frame(self._across)) > 1).alias(
            "_continued"
        )
        summaries = (
            df.groupBy(*self._piece)
            .agg(*aggs)
            .select(*self._piece, carry.alias("_carry"), spans_slices)
        )
        return summaries.filter("_continued").drop("_continued")

    def _correct(
        self, partial_df: DataFrame, carries: DataFrame, corrected: dict[str, Column]
    ) -> DataFrame:
        return (
            null_safe_join(partial_df, broadcast(carries), self._piece, "left")
            .withColumns(corrected)
            .drop("_carry")
        )


WindowLogic = Callable[[DataFrame, GroupWindows], DataFrame]


def over_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    window_fn: WindowLogic,
) -> DataFrame:
    """Apply ``window_fn`` with rows range-partitioned evenly across tasks, regardless of the number of groups.

    ``order_by`` sorts ascending with nulls first and must have no ties within a group. With no keys, the whole
    table is one group. ``window_fn`` may add columns and drop rows, but must preserve its input columns.
    """
    partitioned_df = df.repartitionByRange(
        SHUFFLE_PARTITIONS.of(df.sparkSession), *keys, *order_by
    )
    sliced_df = materialize(partitioned_df.withColumn(_SLICE, spark_partition_id()))
    return window_fn(sliced_df, _SlicedWindows(sliced_df, keys, order_by)).drop(_SLICE)


def over_groups(
    df: DataFrame,
    hot_keys: HotKeys,
    order_by: Sequence[Column | str],
    window_fn: WindowLogic,
) -> DataFrame:
    """Apply ``window_fn`` partitioned by ``hot_keys.column``, splitting only the hot keys across tasks."""
    keys = [hot_keys.column]
    if not hot_keys:
        return window_fn(df, GroupWindows(keys, order_by))
    df = materialize(df)
    unskewed_df = window_fn(
        df.filter(~hot_keys.matches()), GroupWindows(keys, order_by)
    )
    return unskewed_df.unionByName(
        over_large_groups(df.filter(hot_keys.matches()), keys, order_by, window_fn)
    )
