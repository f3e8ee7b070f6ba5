"""Streaming jobs that process all available data and stop. Reruns with the same location process only new data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from arrears.jobs.defaults import REPORTING_DAY, location_or_scratch
from arrears.sources.extracts import Extracts, stream_extract
from arrears.streaming.alerts import DebtorAlerts
from arrears.streaming.loading import DebtorDimension, FactLoad, NatureTotals
from arrears.streaming.stalled import StalledCertificates
from arrears.streaming.updates import CurrentStatus, DailyStatusTotals, UpdateIngestion


def stream_fact_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load incoming certificates into a fact table, exactly once."""
    job = FactLoad(
        Extracts.from_parquet(spark, data_dir), location_or_scratch(spark, location)
    )
    return job.catch_up(stream_extract(spark, data_dir, "certificates"))


def stream_debtor_dimension(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Incrementally load the debtor dimension from incoming links, keeping surrogate keys stable."""
    job = DebtorDimension(
        Extracts.from_parquet(spark, data_dir), location_or_scratch(spark, location)
    )
    return job.catch_up(stream_extract(spark, data_dir, "debtor_links"))


def stream_nature_totals(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain a running count and balance per nature as certificates arrive."""
    job = NatureTotals(
        Extracts.from_parquet(spark, data_dir), location_or_scratch(spark, location)
    )
    return job.catch_up(stream_extract(spark, data_dir, "certificates"))


def stream_debtor_alerts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Emit one alert for each debtor whose enrolled debt reaches 100,000."""
    job = DebtorAlerts(
        Extracts.from_parquet(spark, data_dir), location_or_scratch(spark, location)
    )
    return job.catch_up(stream_extract(spark, data_dir, "certificates"))


def stream_update_intake(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Ingest the update feed: deduplicate redeliveries, quarantine invalid rows and record delays."""
    job = UpdateIngestion(spark, location_or_scratch(spark, location))
    return job.catch_up(stream_extract(spark, data_dir, "certificate_updates"))


def stream_current_status(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain each certificate's latest status and balance from the update feed."""
    job = CurrentStatus(spark, location_or_scratch(spark, location))
    return job.catch_up(stream_extract(spark, data_dir, "certificate_updates"))


def stream_daily_status_totals(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain daily totals of status updates, correcting them for late-arriving rows."""
    job = DailyStatusTotals(
        Extracts.from_parquet(spark, data_dir), location_or_scratch(spark, location)
    )
    return job.catch_up(stream_extract(spark, data_dir, "certificate_updates"))


def stream_stalled_certificates(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    as_of: date = REPORTING_DAY,
) -> DataFrame:
    """Flag unsettled certificates that went more than 90 days without an update."""
    job = StalledCertificates(
        Extracts.from_parquet(spark, data_dir),
        location_or_scratch(spark, location),
        as_of,
    )
    return job.catch_up(stream_extract(spark, data_dir, "certificate_updates"))
