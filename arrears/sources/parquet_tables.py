"""Parquet output tables that are overwritten on each run."""

from pyspark.sql import DataFrame


def replace_table(df: DataFrame, location: str, name: str) -> DataFrame:
    """Overwrite ``<location>/<name>`` with ``df`` and return a scan of the written table."""
    path = f"{location}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
