"""Read CSV files whose column order varies by file, quarantining malformed lines instead of failing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    get,
    lit,
    lower,
    replace,
    size,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from arrears.functions.csv_fields import (
    split_line,
    parse_strict,
    nullify_null_tokens,
    unquote,
)
from arrears.operators.joins import salted_join
from arrears.operators.ranking import keep_first
from arrears.operators.skew import HotKeys, find_hot_keys
from arrears.operators.windows import over_groups
from arrears.sources.file_order import list_splits, stage_splits, with_file_order
from arrears.sources.parquet_tables import replace_table
from arrears.sources.scratch import materialize

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def scan_folder(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Parse a folder of UTF-8 CSV files into the columns of a DDL ``schema``.

    Returns one row per non-empty line after a file's header, with ``file_name``, ``record_no``, ``rejected``
    and ``raw_line``. Columns are matched against each file's header, ignoring case; missing columns and missing
    trailing fields are null. A line is rejected, and its values set to null, if it has more fields than the
    header or a malformed number.
    """
    return scan_text(with_file_metadata(spark.read.text(folder)), schema)


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Return the non-empty lines of a batch or streaming text source, with ``file_name`` and file metadata."""
    # The metadata file name is percent-encoded, but plus signs are literal and must not be decoded as spaces.
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    lines = df.select(
        file_name.alias("file_name"), col("value").alias("raw_line"), "_metadata"
    )
    return lines.filter(col("raw_line") != "")


def scan_text(raw_lines: DataFrame, schema: str) -> DataFrame:
    """Parse the output of :func:`with_file_metadata` like :func:`scan_folder`. The input must contain whole files."""
    staged = stage_splits(raw_lines)
    lines = with_file_order(staged, list_splits(staged))
    return _parse_lines(
        lines,
        lines.filter(col("line_no") == 1),
        find_hot_keys(lines, "file_name"),
        schema,
    )


def scan_lines(lines: DataFrame, schema: str) -> DataFrame:
    """Parse a landing table of ``src_pos``, ``file_name`` and ``raw_line`` like :func:`scan_folder`."""
    hot_keys = find_hot_keys(lines, "file_name")
    lines = lines.filter(col("raw_line") != "")
    numbered_lines = over_groups(
        lines,
        hot_keys,
        ["src_pos"],
        lambda df, windows: windows.numbered(df, "line_no"),
    )
    return _parse_lines(
        numbered_lines, keep_first(lines, ["file_name"], ["src_pos"]), hot_keys, schema
    )


def quarantine_rejected(records: DataFrame, location: str) -> DataFrame:
    """Write the rejected lines to ``<location>/rejected_lines``; return all records without their raw text."""
    parsed = materialize(
        records.withColumn("raw_line", when(col("rejected"), col("raw_line")))
    )
    replace_table(
        parsed.filter("rejected").select("file_name", "record_no", "raw_line"),
        location,
        "rejected_lines",
    )
    return parsed.drop("raw_line")


def _parse_lines(
    lines: DataFrame, headers: DataFrame, hot_keys: HotKeys, schema: str
) -> DataFrame:
    fields = StructType.fromDDL(schema).fields
    header_fields = split_line(replace("raw_line", lit(_BYTE_ORDER_MARK)))
    header_names = transform(header_fields, lambda name: lower(unquote(name)))
    file_layouts = headers.select(
        "file_name",
        size(header_names).alias("width"),
        array(
            *[
                (array_position(header_names, field.name) - 1).cast("int")
                for field in fields
            ]
        ).alias("places"),
    )
    records = salted_join(
        lines.filter(col("line_no") > 1),
        file_layouts,
        "file_name",
        left_hot=hot_keys.spread("line_no"),
    )

    text_columns = {f"{field.name}_text": field for field in fields}
    malformed_flags = array(
        *[
            col(column).isNotNull() & col(f.name).isNull()
            for column, f in text_columns.items()
        ]
    )
    return (
        records.withColumn("fields", split_line(col("raw_line")))
        .withColumns(
            {
                column: unquote(get("fields", col("places")[i]))
                for i, column in enumerate(text_columns)
            }
        )
        .withColumns(
            {column: nullify_null_tokens(col(column)) for column in text_columns}
        )
        .withColumns(
            {
                field.name: parse_strict(col(column), field.dataType)
                for column, field in text_columns.items()
            }
        )
        .withColumn(
            "rejected",
            (size("fields") > col("width")) | array_contains(malformed_flags, True),
        )
        .select(
            "file_name",
            (col("line_no") - 1).alias("record_no"),
            "rejected",
            *[
                when(~col("rejected"), col(field.name)).alias(field.name)
                for field in fields
            ],
            "raw_line",
        )
    )
