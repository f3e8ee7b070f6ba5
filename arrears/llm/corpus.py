"""Helpers for reading and materializing corpus tables, and for deriving document keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, xxhash64

from arrears.sources.scratch import materialize, scratch_path, temporary_scratch

FOLDS = 5

# Delete shuffle files as soon as their result is written, and limit the size of Arrow batches sent to Python:
# the JVM and the Python worker both retain off-heap memory for their largest batch.
_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2000000",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a scratch table, using Spark settings that minimize disk and memory usage."""
    conf = df.sparkSession.conf
    original_conf = {key: conf.get(key) for key in _LOW_FOOTPRINT_CONF}
    for key, value in _LOW_FOOTPRINT_CONF.items():
        conf.set(key, value)
    try:
        return materialize(df)
    finally:
        for key, value in original_conf.items():
            conf.set(key, value)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate scratch tables it created."""
    path = scratch_path(spark, "table")
    with temporary_scratch(spark):
        df = compute()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def held_out() -> Column:
    """Return whether ``doc_id`` is in the fifth of ids held out from all model training; false for a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(False))


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts even when ``doc_id`` is null or duplicated."""
    return xxhash64(col("doc_id").isNull(), "doc_id", "text")


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))
