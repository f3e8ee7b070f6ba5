from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import col, transform

from arrears.functions import csv_fields, dates, labels, numbers
from tests.frames import make_df, collect_rows
from tests.made_up import INFINITY, NAN


def assert_column_function(
    spark, data_type: str, column_fn, cases: list[tuple]
) -> None:
    input_df = make_df(spark, f"value {data_type}", [(value,) for value, _ in cases])
    assert collect_rows(input_df, column_fn(col("value"))) == [
        (expected,) for _, expected in cases
    ]


def test_to_money_rounds_half_away_from_zero_and_nulls_invalid_values(spark):
    cases = [
        (1.005, Decimal("1.01")),
        (-1.005, Decimal("-1.01")),
        (-0.004, 0),
        (9999999999999998.0, 9999999999999998),
    ]
    assert_column_function(
        spark,
        "double",
        numbers.to_money,
        cases + [(value, None) for value in (1e16, INFINITY, NAN, None)],
    )


def test_null_and_nan_amounts_do_not_overflow(spark):
    cases = [
        (-1e16, True),
        (INFINITY, True),
        (9999999999999998.0, False),
        (NAN, False),
        (None, False),
    ]
    assert_column_function(spark, "double", numbers.overflows_money, cases)


def test_rounded_percentage_matches_python_round(spark):
    pairs = [
        (part, whole) for whole in (1, 3, 32, 800, 4000) for part in range(whole + 1)
    ]
    percentage = numbers.rounded_percentage(col("part"), col("whole"))
    actual = collect_rows(
        make_df(spark, "part bigint, whole bigint", pairs), percentage
    )
    assert actual == [(round(part / whole * 100, 2),) for part, whole in pairs]


def test_ratio_of_wide_decimals_preserves_precision(spark):
    amounts_df = make_df(
        spark, "part decimal(38,2), whole decimal(38,2)", [(1, 3_000_000), (1, 0)]
    )
    assert collect_rows(amounts_df, numbers.ratio(col("part"), col("whole"))) == [
        (1 / 3_000_000,),
        (None,),
    ]


def test_parses_only_valid_iso_dates_in_range(spark, as_if_large):
    valid = [
        ("2024-02-29", datetime(2024, 2, 29)),
        ("2018-11-04T00:30:00", datetime(2018, 11, 4, 0, 30)),
        ("2024-01-02 03:04:05.123456789", datetime(2024, 1, 2, 3, 4, 5, 123456)),
        ("1677-09-21", datetime(1677, 9, 21)),
        ("2262-04-11 23:59:59", datetime(2262, 4, 11, 23, 59, 59)),
    ]
    invalid = [
        None,
        "",
        "2020",
        "2020-1-2",
        "2023-02-29",
        "01/02/2020",
        "2020-01-01 24:00:00",
        "2020-01-01 10:00",
        " 2020-01-01",
        "2020-01-01\n",
        "2020-01-01T00:00:00Z",
        "1677-09-20",
        "2262-04-12",
        "9999-12-31",
    ]
    null_cases = [(value, None) for value in invalid]
    assert_column_function(spark, "string", dates.parse_time, valid + null_cases)
    assert_column_function(
        spark,
        "string",
        dates.parse_day,
        [(value, timestamp.date()) for value, timestamp in valid] + null_cases,
    )


def test_day_keys_and_weekdays(spark):
    assert_column_function(
        spark, "date", dates.day_key, [(date(2024, 2, 29), 20240229), (None, -1)]
    )
    assert_column_function(
        spark,
        "date",
        dates.weekday_name,
        [(date(2024, 2, 29), "Thursday"), (date(2024, 3, 3), "Sunday")],
    )


def test_tax_category_returns_first_match(spark):
    cases = [
        ("iss - Multa", "ISS"),
        ("ITBI - Multa", "Multas"),
        ("IPTU e Taxas", "IPTU"),
        ("ITBI e Taxa", "ITBI"),
        ("Sobretaxa", "Taxas"),
        (" IPTU", "Outros"),
        (None, "Outros"),
    ]
    assert_column_function(spark, "string", labels.tax_category, cases)


def test_csv_lines_split_at_commas_outside_quotes(spark):
    def parse_fields(line):
        return transform(csv_fields.split_line(line), csv_fields.unquote)

    long_field = 'a,"' * 20_000
    cases = [
        ('1,"a, ""b""",,c\\', ["1", 'a, "b"', "", "c\\"]),
        (",", ["", ""]),
        ('"' + long_field.replace('"', '""') + '"', [long_field]),
    ]
    assert_column_function(spark, "string", parse_fields, cases)
