"""Recover the original row order of files after a parallel scan."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    element_at,
    from_json,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    xxhash64,
)

from arrears.sources.scratch import COMPACT_PARQUET_OPTIONS, materialize

# Offsets for up to this many splits are inlined in the plan, avoiding a broadcast on every read of the result.
_MAX_INLINE_SPLITS = 32


def stage_splits(source_df: DataFrame) -> DataFrame:
    """Materialize a file source, parsing it once in parallel splits. Only projections and filters may precede this.

    Adds ``file_path``, the split's offset (``_start``) and ID (``_split``), and a ``_row_id`` that increments
    within the split.
    """
    path = col("_metadata.file_path")
    start = col("_metadata.file_block_start")
    split_cols = [
        path.alias("file_path"),
        start.alias("_start"),
        xxhash64(path, start).alias("_split"),
    ]
    indexed_df = source_df.select(
        "*", *split_cols, monotonically_increasing_id().alias("_row_id")
    )
    return materialize(indexed_df.drop("_metadata"), COMPACT_PARQUET_OPTIONS)


def list_splits(staged_df: DataFrame, *extra_aggs: Column) -> list[Row]:
    """Collect one summary row per split (roughly one per scan task) in file order, including any ``extra_aggs``."""
    by_split = staged_df.groupBy("file_path", "_start", "_split")
    return sorted(by_split.agg(count("*"), F.max("_row_id"), *extra_aggs).collect())


def with_file_order(
    staged_df: DataFrame, splits: list[Row], header_rows: int = 0
) -> DataFrame:
    """Add ``line_no`` (1-based per file) and ``src_pos`` (across files in name order) to :func:`stage_splits` output.

    Numbering starts after each file's ``header_rows``. Per-split offsets convert row IDs to positions without a sort.
    """
    offsets = {"_split": [], "line_no": [], "src_pos": []}
    current_path, file_rows, total_rows = None, 0, 0
    for path, _, split_id, row_count, max_row_id, *_ in splits:
        if path != current_path:
            current_path = path
            file_rows = -header_rows
            total_rows = total_rows - header_rows
        file_rows = file_rows + row_count
        total_rows = total_rows + row_count
        for column, value in zip(
            offsets.values(),
            (split_id, file_rows - max_row_id, total_rows - max_row_id),
        ):
            column.append(value)

    position_cols = ("line_no", "src_pos")
    if len(offsets["_split"]) <= _MAX_INLINE_SPLITS:
        arrays = {
            name: from_json(lit(str(values)), "array<bigint>")
            for name, values in offsets.items()
        }
        offset_maps = {
            name: map_from_arrays(arrays["_split"], arrays[name])
            for name in position_cols
        }
        staged_df = staged_df.withColumns(
            {
                name: element_at(mapping, col("_split"))
                for name, mapping in offset_maps.items()
            }
        )
    else:
        staged_df = staged_df.join(
            broadcast(staged_df.sparkSession.createDataFrame(pa.table(offsets))),
            "_split",
        )
    numbered_df = staged_df.withColumns(
        {name: col(name) + col("_row_id") for name in position_cols}
    )
    return numbered_df.drop("_split", "_start", "_row_id")
