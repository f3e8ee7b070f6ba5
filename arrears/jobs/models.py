"""Jobs that fit and apply models."""

from pyspark.sql import DataFrame, SparkSession

from arrears.jobs.defaults import EXTRACT_DAY, REPORTING_YEAR, location_or_scratch
from arrears.models import anomalies, forecast, imputation, payment, segments
from arrears.plans.ledger import Ledger


def payment_model(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Train and save a payment probability model, and score every certificate with it."""
    model, scores_df = payment.train(Ledger.from_parquet(spark, data_dir))
    model.save(location_or_scratch(spark, location))
    return scores_df


def score_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a recovery score for every certificate, imputed where the external score is missing."""
    return imputation.impute_scores(Ledger.from_parquet(spark, data_dir))


def debtor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster debtors into five segments by debt count, amount and payment history."""
    return segments.segment_debtors(Ledger.from_parquet(spark, data_dir))


def registration_forecast(
    spark: SparkSession, data_dir: str, as_of_year: int = EXTRACT_DAY.year
) -> DataFrame:
    """Backtest a forecast of a year's monthly registrations per tax category against actuals."""
    return forecast.forecast_registrations(
        Ledger.from_parquet(spark, data_dir), as_of_year
    )


def unusual_certificates(
    spark: SparkSession, data_dir: str, as_of_year: int = REPORTING_YEAR
) -> DataFrame:
    """Rank all certificates by multivariate anomaly score."""
    return anomalies.rank_unusual(Ledger.from_parquet(spark, data_dir), as_of_year)
