"""Debtor analytics jobs: exposure, co-debtor networks and entity resolution."""

from pyspark.sql import DataFrame, SparkSession

from arrears.plans import debtors, estimates, identity, linkage, network
from arrears.plans.ledger import Ledger
from arrears.sources.extracts import Extracts


def debtor_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each debtor's exposure, both in full and split equally among co-debtors."""
    return debtors.exposure(Ledger.from_parquet(spark, data_dir))


def top_debtors_by_nature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest debtors for each nature (debt type)."""
    return debtors.largest_by_nature(Ledger.from_parquet(spark, data_dir))


def debtor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all debtors by amount owed, with the cumulative share."""
    return debtors.concentration(Ledger.from_parquet(spark, data_dir))


def debtor_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each debtor's certificates, oldest first, with a running balance."""
    return debtors.statements(Ledger.from_parquet(spark, data_dir))


def company_group_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each company's debt across its branches."""
    return debtors.company_groups(Ledger.from_parquet(spark, data_dir))


def duplicate_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find debts that appear to be enrolled under two certificate numbers."""
    return debtors.duplicate_enrolments(Ledger.from_parquet(spark, data_dir))


def nature_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often debt natures co-occur for the same debtor."""
    return debtors.nature_affinity(Ledger.from_parquet(spark, data_dir))


def approx_distinct_debtors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct debtor counts per nature and year, with subtotals."""
    return estimates.estimate_distinct_debtors(Ledger.from_parquet(spark, data_dir))


def approx_heavy_debtors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate heavy hitters: debtors with a large share of all debtor links."""
    return estimates.find_heavy_hitter_debtors(
        Extracts.from_parquet(spark, data_dir)["debtor_links"]
    )


def codebtor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of jointly liable persons and their shared debt."""
    return network.find_codebtor_pairs(Ledger.from_parquet(spark, data_dir))


def codebtor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of debtors linked by shared certificates, with each component's debt."""
    return network.find_codebtor_groups(Ledger.from_parquet(spark, data_dir))


def codebtor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each debtor's PageRank in the co-debtor network."""
    return network.compute_debtor_pagerank(Ledger.from_parquet(spark, data_dir))


def codebtor_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find persons reachable from the top ten debtors by certificate count, with hop counts."""
    return network.compute_hops_from_top_debtors(Ledger.from_parquet(spark, data_dir))


def person_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve person IDs linked by shared tax numbers to a single taxpayer."""
    return identity.resolve_by_tax_number(Extracts.from_parquet(spark, data_dir))


def similar_debtor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of persons whose names are within an edit distance of one."""
    return identity.find_similar_names(Ledger.from_parquet(spark, data_dir))


def debtor_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each person without a tax number to a master record by name similarity and shared co-debtors."""
    return linkage.link_undocumented(Ledger.from_parquet(spark, data_dir))
