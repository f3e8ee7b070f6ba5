"""Forecast a year of monthly registrations from historical data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    make_date,
    month,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from arrears.functions.numbers import ratio
from arrears.plans.ledger import Ledger
from arrears.sources.scratch import materialize

# Number of recent registrations above which a category's own seasonality outweighs the portfolio's.
_SEASON_SMOOTHING = 500


def forecast_registrations(ledger: Ledger, year: int, decay: float = 0.7) -> DataFrame:
    """Return forecast and actual registration counts for each tax category and month of ``year``.

    All prior years are used, with weights decaying exponentially by a factor of ``decay`` per year. A weighted
    linear trend gives each category's annual volume, which is allocated to months by their seasonal shares.
    """
    registered = ledger.with_nature(ledger.certificates, known_only=True).filter(
        F.year("registered_on") <= year
    )
    period_cols = [
        F.year("registered_on").alias("year"),
        month("registered_on").alias("month"),
    ]
    counts = materialize(registered.groupBy("category", *period_cols).count())

    # Zero-fill gaps in the series so that months without registrations count towards the fit.
    start_years = (
        counts.filter(col("year") < year)
        .groupBy("category")
        .agg(F.min("year").alias("since"))
    )
    series = (
        start_years.withColumn("year", explode(sequence("since", lit(year))))
        .withColumn("month", explode(lit(list(range(1, 13)))))
        .join(counts, ["category", "year", "month"], "left")
        .fillna(0, "count")
    )
    age, count = year - col("year"), col("count")
    weight = when(age > 0, F.pow(lit(decay), age - 1))

    def mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    slope = try_divide(
        mean(age * count) - mean(age) * mean(count),
        mean(age * age) - mean(age) * mean(age),
    )
    monthly_stats = series.groupBy("category", "month").agg(
        F.sum(weight * count).alias("past"),
        (mean(count) - zeroifnull(slope) * mean(age)).alias("trend"),
        F.sum(when(col("year") == year, col("count"))).alias("actual_count"),
    )

    by_category = Window.partitionBy("category")
    monthly_stats = monthly_stats.withColumn(
        "pooled", F.sum("past").over(Window.partitionBy("month")) + 1
    )
    pooled_share = ratio(col("pooled"), F.sum("pooled").over(by_category))
    share = (col("past") + pooled_share * _SEASON_SMOOTHING) / (
        F.sum("past").over(by_category) + _SEASON_SMOOTHING
    )
    annual_volume = greatest(F.sum("trend").over(by_category), lit(0.0))
    return monthly_stats.select(
        "category",
        make_date(lit(year), "month", lit(1)).alias("month_start"),
        "actual_count",
        (annual_volume * share).alias("forecast_count"),
    )
