"""Small helpers for combining DataFrames."""

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from arrears.settings import TASK_ROWS


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame from a DDL schema."""
    fields = StructType.fromDDL(schema).fields
    return (
        spark.range(0)
        .select(*[lit(None).cast(f.dataType).alias(f.name) for f in fields])
        .limit(0)
    )


def conform(df: DataFrame, schema: str) -> DataFrame:
    """Select columns by name, ordering and casting them to match a DDL schema."""
    return df.select(
        *[col(field.name).cast(field.dataType) for field in StructType.fromDDL(schema)]
    )


def as_single_group(df: DataFrame) -> GroupedData:
    """Put all rows in one group for a single task to process. Use only when the row count is known to be small."""
    return df.withColumn("_whole", lit(True)).groupBy("_whole")


def partitions_for(df: DataFrame) -> int:
    """Return a partition count for a materialized DataFrame that uses every core and bounds the rows per task."""
    spark = df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(df.count() / TASK_ROWS.of(spark)),
    )


def sum_or_zero(column: Column | str) -> Column:
    """Sum a count column, returning zero if the group has no non-null values."""
    return coalesce(F.sum(column), lit(0))
