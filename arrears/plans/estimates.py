"""Approximate aggregations with bounded error that shuffle sketches and summaries instead of rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    log,
    percentile_approx,
    pmod,
    posexplode,
)

from arrears.functions.numbers import ratio
from arrears.operators.frames import union_all
from arrears.plans.ledger import Ledger
from arrears.plans.report_sources import ReportSource
from arrears.plans.reports import PERCENTILES, positive_balances

# 2**13 HyperLogLog registers give distinct counts a standard error of about 1.2%.
_SKETCH_BITS = 13

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# Balances within one bin differ by at most 0.4%.
_BINS_PER_LOG_UNIT = 256

_HASH_BUCKETS = 8192


def estimate_distinct_debtors(ledger: Ledger) -> DataFrame:
    """Count certificates and estimate distinct debtors per nature and year, per nature, and overall.

    Subtotals merge the HyperLogLog sketches of their groups, so a debtor in several groups is counted once.
    """
    group_keys = ["idnaturezadivida", "anoinscricao"]
    certificates = ledger.certificates.select("numcda", *group_keys)
    linked_certificates = certificates.join(
        ledger.links.select("numcda").distinct(), "numcda", "left_semi"
    )
    sketches = (
        union_all([linked_certificates, ledger.with_debtors(certificates)])
        .groupBy(*group_keys)
        .agg(
            count_if(col("idpessoa").isNull()).alias("certificates"),
            hll_sketch_agg("idpessoa", _SKETCH_BITS).alias("debtors"),
        )
    )
    totals = sketches.rollup(*group_keys).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("certificates").alias("certificate_count"),
        hll_sketch_estimate(hll_union_agg("debtors")).alias("debtor_estimate"),
    )
    return totals.select(
        "rolled_up", *group_keys, "certificate_count", "debtor_estimate"
    )


def estimate_balance_quantiles(ledger: Ledger) -> DataFrame:
    """Estimate the reported balance percentiles per nature name. Each estimate is an observed balance."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    quantiles = (
        ledger.with_nature(ledger.outstanding, known_only=True)
        .groupBy("name")
        .agg(
            count("*").alias("certificate_count"),
            percentile_approx("balance", fractions, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
    )
    return quantiles.select(
        "*", posexplode("estimates").alias("index", "balance_estimate")
    ).select(
        "name",
        get(lit(list(PERCENTILES)), "index").alias("percentil"),
        "certificate_count",
        "balance_estimate",
    )


def cumulative_balance(source: ReportSource) -> DataFrame:
    """Estimate each tax category's concentration curve from a histogram, without ranking rows.

    Each balance is approximated by the mean of its logarithmic bin. This overestimates a point on the curve by less
    than a shift of 0.4 percentiles would. A category has at most about 10,600 bins.
    """
    balance = col("valor_saldo")
    bin_count = col("facts")
    bin_amount = col("amount")
    bins = (
        positive_balances(source)
        .groupBy("category", floor(log(balance) * _BINS_PER_LOG_UNIT).alias("bin"))
        .agg(
            F.sum("fact_count").alias("facts"),
            F.sum(balance * col("fact_count")).alias("amount"),
        )
    )
    category_window = Window.partitionBy("category")
    cumulative_bins = bins.withColumns(
        {
            "facts_so_far": F.sum(bin_count).over(category_window.orderBy("bin")),
            "amount_so_far": F.sum(bin_amount).over(category_window.orderBy("bin")),
            "row_count": F.sum(bin_count).over(category_window),
            "total": F.sum(bin_amount).over(category_window),
        }
    )
    excess_fraction = (
        col("facts_so_far") * 100 - col("row_count") * col("percentil")
    ) / (bin_count * 100)
    share = (
        ratio(col("amount_so_far") - bin_amount * excess_fraction, col("total")) * 100
    )
    return (
        cumulative_bins.withColumn("percentil", explode(lit(list(PERCENTILES))))
        .filter((excess_fraction >= 0) & (excess_fraction < 1))
        .select("category", "percentil", "row_count", share.alias("share_estimate"))
    )


def find_heavy_hitter_debtors(
    links: DataFrame, inverse_support: int = 500
) -> DataFrame:
    """Return the persons who account for at least ``1 / inverse_support`` of the links with a non-null person id.

    The first pass counts links per hash bucket. A heavy hitter's bucket always meets the threshold, so the second
    pass counts only the persons in those few buckets. There are no false negatives, and the counts are exact.
    """
    persons = (
        links.select("idpessoa")
        .dropna()
        .withColumn("bucket", pmod(F.hash("idpessoa"), lit(_HASH_BUCKETS)))
    )
    bucket_sizes = dict(persons.groupBy("bucket").count().collect())
    total_links = sum(bucket_sizes.values())
    heavy_buckets = [
        bucket
        for bucket, size in bucket_sizes.items()
        if size * inverse_support >= total_links
    ]
    return (
        persons.filter(col("bucket").isin(heavy_buckets))
        .groupBy("idpessoa")
        .agg(
            count("*").alias("link_estimate"),
            lit(total_links).cast("bigint").alias("link_total"),
        )
        .filter(col("link_estimate") * inverse_support >= total_links)
    )
