"""Helpers for building small DataFrames and collecting them as plain Python values."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def collect_rows(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect the rows as a list of tuples, preserving their order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_row_set(df: DataFrame, *columns: Column | str) -> set[tuple]:
    """Collect the rows as a set of tuples, asserting that there are no duplicates."""
    rows = collect_rows(df, *columns)
    assert len(set(rows)) == len(rows)
    return set(rows)
