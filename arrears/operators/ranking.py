"""Deduplication, top-N per group and consecutive row numbering."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, monotonically_increasing_id, shiftright

from arrears.sources.scratch import COMPACT_PARQUET_OPTIONS, materialize

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_INDEX_BITS = 33


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per group, numbered from 1 in ``rank_col``. Null is treated as a regular key.

    For limits up to 1,000, Spark applies the limit within each input partition before the shuffle, so even a very
    large group shuffles at most ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def keep_first(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row by ``order_by``. Its nulls are not filled from later rows."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    after: int = 0,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Number the rows ``after + 1``, ``after + 2``, ... in the order given by ``order_by``, which must have no ties.

    The rows are globally sorted and materialized with their index within each partition. Materializing fixes the
    sampled range boundaries, so the numbers are stable across reads. Only one count per partition is collected to
    the driver. The columns in ``drop`` are used only for sorting and are neither materialized nor returned.
    """
    sorted_df = df.orderBy(*order_by).withColumn(
        "_stamp", monotonically_increasing_id()
    )
    indexed_df = materialize(sorted_df.drop(*drop), COMPACT_PARQUET_OPTIONS)
    partition_id = shiftright("_stamp", _ROW_INDEX_BITS).cast("int")
    row_index = col("_stamp").bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=after + 1,
    )
    return indexed_df.withColumn(
        output_col, get(lit(list(offsets)), partition_id) + row_index
    ).drop("_stamp")
