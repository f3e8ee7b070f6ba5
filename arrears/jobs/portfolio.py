"""Portfolio and debt recovery analytics jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from arrears.jobs.defaults import EXTRACT_DAY, REPORTING_YEAR
from arrears.plans import enforcement, estimates, portfolio, recovery
from arrears.plans.ledger import Ledger
from arrears.plans.report_sources import ExtractSource


def portfolio_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts and balances by category, status and year, with all subtotals."""
    return portfolio.cube(Ledger.from_parquet(spark, data_dir))


def debt_aging(
    spark: SparkSession, data_dir: str, as_of_year: int = REPORTING_YEAR
) -> DataFrame:
    """Aggregate debt in collection by nature and aging bucket."""
    return portfolio.build_aging_report(
        Ledger.from_parquet(spark, data_dir), as_of_year
    )


def monthly_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count certificate registrations per month, including months with none."""
    return portfolio.count_monthly_registrations(Ledger.from_parquet(spark, data_dir))


def balance_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tax category's Gini coefficient and the balance share of its top one percent."""
    return portfolio.compute_balance_concentration(Ledger.from_parquet(spark, data_dir))


def balance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find certificates whose balance is a high outlier for their nature and year."""
    return portfolio.find_balance_outliers(Ledger.from_parquet(spark, data_dir))


def balance_first_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the leading digits of each nature's balances with Benford's law."""
    return portfolio.compute_benford_stats(Ledger.from_parquet(spark, data_dir))


def days_to_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time from certificate registration to payment or cancellation."""
    return portfolio.compute_resolution_times(Ledger.from_parquet(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible monetary-unit sample of certificates for auditors."""
    return portfolio.draw_audit_sample(Ledger.from_parquet(spark, data_dir))


def expected_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate debt in collection per nature, weighted by recovery score."""
    return recovery.expected_recovery(Ledger.from_parquet(spark, data_dir))


def collection_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 certificates by expected recovery in each collection phase."""
    return recovery.build_worklist(Ledger.from_parquet(spark, data_dir))


def limitation_schedule(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Aggregate debt in collection by the year it becomes time-barred."""
    return enforcement.limitation_schedule(Ledger.from_parquet(spark, data_dir), as_of)


def court_filings(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """List the certificates of debtors worth suing, assigning each to a court filing unless time-barred."""
    return enforcement.court_filings(Ledger.from_parquet(spark, data_dir), as_of)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed payment rate in each recovery score band."""
    return recovery.compute_score_calibration(Ledger.from_parquet(spark, data_dir))


def score_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC of recovery scores as a predictor of payment, per year."""
    return recovery.compute_auc_by_year(Ledger.from_parquet(spark, data_dir))


def payment_survival_curve(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Estimate each nature's survival curve: the share of certificates still unpaid over time."""
    return recovery.estimate_survival_curve(Ledger.from_parquet(spark, data_dir), as_of)


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate nine balance percentiles for each nature."""
    return estimates.estimate_balance_quantiles(Ledger.from_parquet(spark, data_dir))


def approx_cumulative_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fast approximation of each tax category's concentration curve."""
    return estimates.cumulative_balance(ExtractSource.from_parquet(spark, data_dir))
