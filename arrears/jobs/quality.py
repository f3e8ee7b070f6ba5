"""Data quality checks on the extracts."""

from pyspark.sql import DataFrame, SparkSession

from arrears.plans import drift, quality
from arrears.sources.extracts import Extracts


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in required columns and keys."""
    return quality.count_missing_values(Extracts.from_parquet(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys, distinguishing exact duplicates from conflicting records."""
    return quality.find_duplicate_keys(Extracts.from_parquet(spark, data_dir))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no matching nature, status, certificate or person."""
    return quality.find_unmatched_keys(Extracts.from_parquet(spark, data_dir))


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names and amounts that are too large for their warehouse columns."""
    return quality.find_oversized_values(Extracts.from_parquet(spark, data_dir))


def date_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count date strings a load would map to the unknown date key, and report the range of valid dates."""
    return quality.audit_dates(Extracts.from_parquet(spark, data_dir))


def person_register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report persons that are duplicated, unknown, unlinked, or missing a name or tax number."""
    return quality.audit_persons(Extracts.from_parquet(spark, data_dir))


def extract_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data drift in each column between the previous and current extracts."""
    extracts = Extracts.from_parquet(spark, data_dir)
    return drift.column_drift(extracts.prior(), extracts)
