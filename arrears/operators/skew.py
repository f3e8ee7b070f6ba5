"""Hot key detection, so that joins and windows can split skewed keys across tasks."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    create_map,
    desc,
    element_at,
    explode,
    greatest,
    grouping,
    lit,
    pmod,
    sequence,
    when,
)

from arrears.operators.frames import union_all
from arrears.settings import BROADCAST_ROWS, HOT_KEY_ROWS, SHUFFLE_PARTITIONS, TASK_ROWS
from arrears.sources.scratch import materialize

# Expected sample count of the smallest hot key; enough to estimate its size within about 10%.
_SAMPLE_HITS = 100

# Factor by which a table's size can be overestimated before it must be resampled.
_SAMPLE_SLACK = 4

# Expected sample count of the smallest key with hot join output, and a cutoff with a 1 in 10,000 false negative rate.
_PRODUCT_HITS, _SUSPECT_HITS = 16, 4


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a column, each with the number of slices (salt buckets) to split its rows into.

    Inaccurate estimates affect load balancing only, never results.
    ``spread_by`` names the columns hashed to compute the salt, which keeps it deterministic across task retries.
    """

    column: str
    slices: Mapping[object, int] = field(default_factory=dict)
    spread_by: tuple[str, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.slices)

    def __or__(self, other: "HotKeys") -> "HotKeys":
        """Return the union of both sets of hot keys, keeping the larger slice count per key."""
        max_counts = {
            key: max(count, self.slices.get(key, 1))
            for key, count in other.slices.items()
        }
        return replace(self, slices={**self.slices, **max_counts})

    def __mul__(self, other: "HotKeys") -> "HotKeys":
        """Multiply the slice counts per key to size the output of joining both sides."""
        products = {
            key: count * self.slices.get(key, 1) for key, count in other.slices.items()
        }
        return replace(self, slices={**self.slices, **products})

    def without_null(self) -> "HotKeys":
        return replace(
            self,
            slices={
                key: count for key, count in self.slices.items() if key is not None
            },
        )

    def spread(self, *columns: str) -> "HotKeys":
        """Return a copy salted by ``columns``, which should vary within a key."""
        return replace(self, spread_by=columns)

    def named(self, column: str) -> "HotKeys":
        """Return a copy that applies the same hot keys to another column."""
        return replace(self, column=column)

    def colocate(self, df: DataFrame) -> DataFrame:
        """Repartition by the key so that later steps share one shuffle, unless there are hot keys."""
        return df if self else df.repartition(self.column)

    def matches(self) -> Column:
        """Return whether a row's key is hot; never null."""
        key = col(self.column)
        values = [value for value in self.slices if value is not None]
        return when(key.isNull(), None in self.slices).otherwise(key.isin(values))

    def slice_count(self) -> Column:
        """Return the slice count of a row's key, or 1 if the key is not hot."""
        key = col(self.column)
        count = when(~self.matches(), 1).when(key.isNull(), self.slices.get(None, 1))
        entries = [
            lit(part)
            for entry in self.slices.items()
            if entry[0] is not None
            for part in entry
        ]
        return (
            count.otherwise(element_at(create_map(*entries), key)) if entries else count
        )

    def own_slice(self) -> Column:
        """Return a row's salt value."""
        return pmod(F.hash(*self.spread_by), self.slice_count())

    def every_slice(self) -> Column:
        """Replicate a row once for each salt value of its key."""
        return explode(sequence(lit(0), self.slice_count() - 1))


def find_hot_keys(df: DataFrame, column: str) -> HotKeys:
    """Sample ``column`` to estimate which keys exceed half an average shuffle partition.

    There are at most two such keys per partition, which bounds the rows collected to the driver. The sample is sized
    to detect only those keys, so it scales with partition count rather than table size. Pass a materialized table,
    because the estimate evaluates ``df`` again.
    """
    floor = HOT_KEY_ROWS.of(df.sparkSession)
    num_partitions = SHUFFLE_PARTITIONS.of(df.sparkSession)
    keys = df.select(column)
    target_size = 2 * num_partitions * _SAMPLE_HITS
    max_fraction = min(1.0, _SAMPLE_HITS / floor)
    fraction = min(
        max_fraction, _SAMPLE_SLACK * target_size / _estimate_row_count(keys)
    )
    while True:
        counts = (
            keys.sample(fraction, seed=0)
            .rollup(column)
            .agg(F.count("*").alias("hits"), grouping(column).alias("is_total"))
            .orderBy(desc("is_total"), desc("hits"))
            .take(2 * num_partitions + 1)
        )
        sample_size = counts[0].hits if counts else 0
        if sample_size >= target_size or fraction == max_fraction:
            break
        fraction = (
            min(max_fraction, 2 * fraction * target_size / sample_size)
            if sample_size
            else max_fraction
        )
    key_counts = {row[column]: row.hits for row in counts[1:]}
    return HotKeys(
        column,
        _slices_needed(
            key_counts,
            half_partition=sample_size / (2 * num_partitions),
            floor=floor * fraction,
        ),
    )


def find_hot_products(
    left: DataFrame, right_dfs: Sequence[DataFrame], column: str
) -> list[HotKeys]:
    """Return the keys to salt in each table of a chain of left joins, so that no key's *output* overloads a task.

    A key's output size is the product of its row counts, which can be huge even if no single input is skewed. All
    but the rarest keys are therefore counted exactly. The table with the most rows for a key is split first.
    """
    spark = left.sparkSession
    tables = [left, *(right.filter(col(column).isNotNull()) for right in right_dfs)]
    floor = HOT_KEY_ROWS.of(spark)
    num_partitions = SHUFFLE_PARTITIONS.of(spark)
    tagged_keys = union_all(
        df.select(column, lit(side).alias("side")) for side, df in enumerate(tables)
    )
    left_count, *right_counts = (
        count_if(col("side") == side) for side in range(len(tables))
    )
    output_size = math.prod(
        (greatest(count, lit(1)) for count in right_counts),
        start=left_count.cast("double"),
    )
    aggs = [
        array(left_count, *right_counts).alias("counts"),
        output_size.alias("output"),
    ]
    # Equal factors reach a given product with the fewest input rows; a factor of 1 may mean no matching row.
    min_rows = len(tables) * floor ** (1 / len(tables)) - len(right_dfs)
    candidates = (
        _without_rare_keys(tagged_keys, column, min_rows)
        .groupBy(column)
        .agg(*aggs)
        .filter(f"output > {floor}")
    )
    top_keys = {
        row[column]: row
        for row in candidates.orderBy(desc("output")).take(2 * num_partitions)
    }

    slices: list[dict] = [{} for _ in tables]
    if top_keys:
        output_sizes = {key: row.output for key, row in top_keys.items()}
        half_partition = tagged_keys.groupBy(column).agg(*aggs).agg(
            F.sum("output")
        ).first()[0] / (2 * num_partitions)
        for key, num_slices in _slices_needed(
            output_sizes, half_partition=half_partition, floor=floor
        ).items():
            for count, side in sorted(
                zip(top_keys[key].counts, range(len(tables))), reverse=True
            ):
                if min(count, num_slices) > 1:
                    slices[side][key] = min(count, num_slices)
                    num_slices = math.ceil(num_slices / count)
    return [HotKeys(column, table_slices) for table_slices in slices]


def _without_rare_keys(df: DataFrame, column: str, min_rows: float) -> DataFrame:
    """Drop keys estimated to have far fewer than ``min_rows`` rows, when sampling is worth the cost."""
    spark = df.sparkSession
    if min_rows < 2 * _PRODUCT_HITS or _estimate_row_count(df) <= TASK_ROWS.of(spark):
        return df
    sample_counts = (
        df.sample(_PRODUCT_HITS / min_rows, seed=0)
        .groupBy(col(column).alias("_suspect"))
        .count()
    )
    candidates = materialize(
        sample_counts.filter(col("count") >= _SUSPECT_HITS).select("_suspect")
    )
    if candidates.count() > BROADCAST_ROWS.of(spark):
        return df
    return df.join(
        broadcast(candidates), col(column).eqNullSafe(col("_suspect")), "left_semi"
    )


def _estimate_row_count(keys: DataFrame) -> int:
    """Estimate the row count from the optimizer's file size statistics, without a scan."""
    return (
        1 + int(keys._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) // 8
    )


def _slices_needed(
    key_counts: Mapping[object, int], half_partition: float, floor: float
) -> dict[object, int]:
    """Return each hot key's slice count. Slices are 1/8 of a partition, so a few hashing together add little skew."""
    threshold = max(half_partition, floor)
    return {
        key: math.ceil(4 * count / half_partition)
        for key, count in key_counts.items()
        if count > threshold
    }
