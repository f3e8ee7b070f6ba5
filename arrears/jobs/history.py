"""Jobs that combine the extract with the update feed."""

from pyspark.sql import DataFrame, SparkSession

from arrears.jobs.defaults import REPORTING_YEAR, location_or_scratch
from arrears.plans import history
from arrears.plans.current_certificates import CurrentCertificates
from arrears.sources.extracts import Extracts
from arrears.sources.parquet_tables import replace_table


def certificate_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert the update feed into the current certificates table, seeding it from the extract on the first run."""
    extracts = Extracts.from_parquet(spark, data_dir)
    current_certificates = CurrentCertificates(
        spark, location_or_scratch(spark, location)
    )
    if not current_certificates.table.batches():
        current_certificates.reset(extracts["certificates"])
    current_certificates.merge(extracts["certificate_updates"])
    return current_certificates.read()


def status_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write a history table of each certificate's status periods."""
    periods_df = history.build_status_periods(Extracts.from_parquet(spark, data_dir))
    return replace_table(
        periods_df, location_or_scratch(spark, location), "status_history"
    )


def certificate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the field-level changes made by each update, with old and new values."""
    return history.detect_field_changes(Extracts.from_parquet(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count certificate transitions between statuses."""
    return history.count_status_transitions(Extracts.from_parquet(spark, data_dir))


def status_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each status's probability of ending in payment rather than cancellation."""
    return history.estimate_payment_probability(Extracts.from_parquet(spark, data_dir))


def month_end_portfolio(
    spark: SparkSession, data_dir: str, as_of_year: int = REPORTING_YEAR
) -> DataFrame:
    """Build month-end snapshots of the portfolio by status for a given year."""
    return history.build_month_end_snapshots(
        Extracts.from_parquet(spark, data_dir), as_of_year
    )


def balance_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the balance roll-forward per nature, from the extract through all updates."""
    return history.compute_balance_rollforward(Extracts.from_parquet(spark, data_dir))
