"""JSON Lines exports for consumers outside the warehouse."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, json_object_keys, size, struct, to_json
from pyspark.sql.types import StructType

from arrears.functions.numbers import finite_or_null

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def _json_safe_columns(df: DataFrame) -> list[Column]:
    """Return all columns, replacing NaN and infinite doubles with null because JSON cannot represent them."""
    return [
        finite_or_null(df[name]).alias(name) if dtype == "double" else df[name]
        for name, dtype in df.dtypes
    ]


def to_json_lines(df: DataFrame) -> DataFrame:
    """Serialize each row as a JSON object, including null fields."""
    return df.select(
        to_json(struct(*_json_safe_columns(df)), _KEEP_NULLS_OPTIONS).alias("value")
    )


def write_json_records(df: DataFrame, location: str, name: str) -> None:
    """Overwrite ``<location>/<name>`` with UTF-8 JSON Lines, including null fields."""
    df.select(*_json_safe_columns(df)).write.mode("overwrite").options(
        **_KEEP_NULLS_OPTIONS
    ).json(f"{location}/{name}")


def read_json_records(
    spark: SparkSession, location: str, name: str, schema: StructType
) -> DataFrame:
    """Read exported records, adding ``field_count``, the number of keys in each JSON object."""
    lines = spark.read.text(f"{location}/{name}")
    parsed_df = lines.select(
        from_json("value", schema).alias("record"),
        size(json_object_keys("value")).alias("field_count"),
    )
    return parsed_df.select("record.*", "field_count")
