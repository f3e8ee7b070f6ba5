"""Column expressions for parsing CSV text into typed values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    trim,
    when,
)
from pyspark.sql.types import DataType, DoubleType, IntegralType

from arrears.functions.numbers import finite_or_null

# Strings that spreadsheets and export tools write for a missing value.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching iterative, so long fields cannot overflow the stack.
_FIELD_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'
_ENDS_IN_QUOTES = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
_INFINITY = r"(?i)\A[+-]?inf(?:inity)?\z"
_DECIMAL_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def split_line(line: Column) -> Column:
    """Split a line into fields, keeping their quotes. Quoted commas and all backslashes are treated as literals."""
    return regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA), 1)


def unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)


def leaves_quote_open(line: Column) -> Column:
    """Whether a line ends within a quoted field. A quote opens one only at the start of a field."""
    return line.contains('"') & line.rlike(_ENDS_IN_QUOTES)


def nullify_null_tokens(text: Column) -> Column:
    return when(~text.isin(*NULL_TOKENS), text)


def parse_strict(text: Column, data_type: DataType) -> Column:
    """Cast a string to ``data_type``, returning null if it is malformed or out of range."""
    if isinstance(data_type, DoubleType):
        return when(
            text.rlike(_DECIMAL_NUMBER), finite_or_null(text.try_cast(data_type))
        )
    return text.try_cast(data_type)


def parse_lenient(text: Column, data_type: DataType) -> Column:
    """Cast a string to ``data_type``, also accepting infinity, and ``123.0`` from tools that lack nullable integers."""
    if isinstance(data_type, IntegralType):
        text = when(text.endswith(".0"), left(text, length(text) - 2)).otherwise(text)
    if isinstance(data_type, DoubleType):
        text = when(trim(text).rlike(f"{_DECIMAL_NUMBER}|{_INFINITY}"), text)
    return text.try_cast(data_type)
