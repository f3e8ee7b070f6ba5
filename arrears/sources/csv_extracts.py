"""Read the seven CSV extracts of a full load. Any malformed input fails the load."""

import csv
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    from_csv,
    lower,
    min_by,
    size,
    when,
)
from pyspark.sql.types import StructField, StructType

from arrears.functions.csv_fields import (
    leaves_quote_open,
    parse_lenient,
    split_line,
    nullify_null_tokens,
)
from arrears.session import map_concurrently
from arrears.sources import filesystem
from arrears.sources.csv_stitching import UnclosedQuoteError, is_blank, stitched_records
from arrears.sources.extracts import SCHEMAS, Extracts
from arrears.sources.file_order import list_splits, stage_splits, with_file_order
from arrears.sources.scratch import COMPACT_PARQUET_OPTIONS, materialize

# The numbered file name that the tax system gives each extract, accepted in place of the extract's own name.
NUMBERED_FILES = {
    "certificates": "001.csv",
    "debt_natures": "002.csv",
    "debt_statuses": "003.csv",
    "recovery_scores": "004.csv",
    "debtor_links": "005.csv",
    "individuals": "006.csv",
    "companies": "007.csv",
}

# A load needs only the code and name columns from the two lookup tables.
_REQUIRED_SCHEMAS = SCHEMAS | {
    "debt_natures": "src_pos bigint, idnaturezadivida bigint, nomnaturezadivida string",
    "debt_statuses": "src_pos bigint, codsituacaocda bigint, nomsituacaocda string",
}


class ExtractError(Exception):
    """Raised when an extract is missing, lacks a required column or contains a malformed record."""


def read_csv_extracts(spark: SparkSession, folder: str) -> Extracts:
    """Read ``<folder>/<name>.csv`` for all seven extracts; each is a file, or a folder of part files in name order."""
    paths = {name: _find_extract_path(spark, folder, name) for name in NUMBERED_FILES}
    missing_files = [f"{name}.csv" for name, path in paths.items() if path is None]
    if missing_files:
        raise ExtractError(f"{folder} lacks {', '.join(missing_files)}.")
    tables = map_concurrently(
        spark,
        lambda name: read_csv_table(spark, paths[name], _REQUIRED_SCHEMAS[name]),
        paths,
    )
    return Extracts.from_frames(spark, dict(zip(paths, tables)))


def read_csv_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns of a DDL ``schema`` by header name, ignoring case; ``src_pos`` is the file order.

    Each line is first parsed as one record. The input is reread and reassembled only if a quoted field spans lines.
    """
    fields = [field for field in StructType.fromDDL(schema) if field.name != "src_pos"]
    lines = spark.read.text(path).filter(~is_blank(col("value")))
    first_line = lines.filter(col("_metadata.file_block_start") == 0).first()
    header_names = [name.lower() for name in next(csv.reader(first_line or [""]))]
    missing_columns = {field.name for field in fields} - set(header_names)
    if missing_columns:
        raise ExtractError(
            f"{path} has no column {', '.join(sorted(missing_columns))}."
        )

    staged = stage_splits(
        _parse_records(
            lines.withColumn("runs_on", leaves_quote_open(col("value"))),
            header_names,
            fields,
        )
    )
    splits = list_splits(staged, _is_valid_split(), F.max("runs_on").alias("runs_on"))
    if any(split.runs_on for split in splits):
        try:
            staged = materialize(
                _parse_records(stitched_records(spark, path), header_names, fields),
                COMPACT_PARQUET_OPTIONS,
            )
        except UnclosedQuoteError as error:
            raise ExtractError(error) from error
        splits = list_splits(staged, _is_valid_split())

    table = with_file_order(staged, splits, header_rows=1)
    if not all(split.is_sound for split in splits):
        header_error = when(
            ~col("is_header"), "the header differs from that of another part"
        )
        record_error = when(col("line_no") == 0, header_error).otherwise(col("problem"))
        bad_record = (
            table.withColumn("problem", record_error)
            .dropna(subset="problem")
            .orderBy("src_pos")
            .first()
        )
        if bad_record:
            raise ExtractError(
                f"{bad_record.file_path}, record {bad_record.line_no}: {bad_record.problem}."
            )
    return table.filter(col("line_no") > 0).select(
        "src_pos", *[field.name for field in fields]
    )


def _is_valid_split() -> Column:
    """Check that a split contains only valid records, preceded by a header if it is the file's first split."""
    is_header_or_malformed = col("is_header") | col("problem").isNotNull()
    is_valid_first_split = min_by("is_header", "_row_id") & (
        count_if(is_header_or_malformed) == 1
    )
    return (
        when(col("_start") == 0, is_valid_first_split)
        .otherwise(~F.max(is_header_or_malformed))
        .alias("is_sound")
    )


def _find_extract_path(spark: SparkSession, folder: str, name: str) -> str | None:
    candidates = (f"{folder}/{name}.csv", f"{folder}/{NUMBERED_FILES[name]}")
    return next((path for path in candidates if filesystem.exists(spark, path)), None)


def _parse_records(
    records: DataFrame, header_names: list[str], fields: list[StructField]
) -> DataFrame:
    """Replace each record's ``value`` with typed fields, any parse error (``problem``) and an ``is_header`` flag."""
    cell_names = [f"cell_{i}" for i in range(len(header_names))]
    raw_schema = ", ".join(f"{name} string" for name in [*cell_names, "uneven"])
    parsed = from_csv(
        "value", raw_schema, {"escape": '"', "columnNameOfCorruptRecord": "uneven"}
    )
    raw_values = {
        field.name: col("cells")[cell_names[header_names.index(field.name)]]
        for field in fields
    }
    has_extra_fields = size(split_line(col("cells.uneven"))) > len(header_names)
    errors = [when(has_extra_fields, "more fields than the header")] + [
        when(
            col(f"{name}_text").isNotNull() & col(name).isNull(),
            f"{name} is not a number of its type",
        )
        for name in raw_values
    ]
    is_header = reduce(
        and_, (lower(value).eqNullSafe(name) for name, value in raw_values.items())
    )
    return (
        records.withColumn("cells", parsed)
        .withColumns(
            {
                f"{name}_text": nullify_null_tokens(value)
                for name, value in raw_values.items()
            }
        )
        .withColumns(
            {
                field.name: parse_lenient(col(f"{field.name}_text"), field.dataType)
                for field in fields
            }
        )
        .withColumns({"problem": coalesce(*errors), "is_header": is_header})
        .drop("value", "cells", *[f"{name}_text" for name in raw_values])
    )
