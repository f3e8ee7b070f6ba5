"""Estimate debt recovery and evaluate how well the supplied recovery scores predict payment."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    lit,
    product,
    when,
)

from arrears.functions.labels import is_paid, is_settled
from arrears.functions.numbers import money_sum, money_sum_or_zero, ratio, int_div
from arrears.operators.ranking import top_n_per_group
from arrears.operators.windows import over_large_groups
from arrears.plans.ledger import Ledger

SCORE_BANDS = 10
UNSCORED_BAND = -1


def _get_expected_recoveries(ledger: Ledger) -> DataFrame:
    expected_amount = col("balance").cast("double") * col("score")
    return ledger.with_score(ledger.in_collection).withColumn(
        "expected_amount", expected_amount
    )


def _get_payment_outcomes(ledger: Ledger) -> DataFrame:
    return ledger.with_status(ledger.with_score(ledger.certificates)).withColumn(
        "paid", is_paid(col("status_name"))
    )


def expected_recovery(ledger: Ledger) -> DataFrame:
    """Return the total and score-weighted balance in collection per nature name."""
    has_score = col("score").isNotNull()
    balance = col("balance")
    return (
        ledger.with_nature(_get_expected_recoveries(ledger))
        .groupBy("name")
        .agg(
            count("*").alias("certificate_count"),
            money_sum(balance).alias("total_balance"),
            money_sum_or_zero(when(~has_score, balance)).alias("unscored_balance"),
            F.sum("expected_amount").alias("expected_amount"),
            ratio(F.sum("expected_amount"), F.sum(when(has_score, balance))).alias(
                "expected_rate"
            ),
        )
    )


def build_worklist(ledger: Ledger, limit: int = 100) -> DataFrame:
    """Return the top ``limit`` scored certificates in collection by expected amount, per collection phase."""
    scored = _get_expected_recoveries(ledger).filter(col("score").isNotNull())
    top_n = top_n_per_group(
        scored,
        ["codfasecobranca"],
        [desc("expected_amount"), "numcda"],
        limit,
        "work_rank",
    )
    return top_n.select(
        "codfasecobranca", "work_rank", "numcda", "balance", "score", "expected_amount"
    )


def compute_score_calibration(ledger: Ledger) -> DataFrame:
    """Return the observed payment rate for each of ten equal-width score bands and for unscored certificates."""
    # Comparing with the band edges is exact, whereas multiplying can round a score just below an edge up to it.
    band_index = sum(
        (col("score") >= edge / SCORE_BANDS).cast("int")
        for edge in range(1, SCORE_BANDS)
    )
    return (
        _get_payment_outcomes(ledger)
        .groupBy(coalesce(band_index, lit(UNSCORED_BAND)).alias("score_band"))
        .agg(
            count("*").alias("certificate_count"),
            count_if("paid").alias("paid_count"),
            ratio(count_if("paid"), count("*")).alias("paid_share"),
            avg("score").alias("mean_score"),
        )
    )


def compute_auc_by_year(ledger: Ledger) -> DataFrame:
    """Return the exact AUC per year: the probability a paid certificate outscores an unpaid one, ties counting half."""
    paid, unpaid = col("paid"), col("unpaid")
    counts_by_score = (
        _get_payment_outcomes(ledger)
        .filter(col("score").isNotNull())
        .groupBy(col("anoinscricao").alias("ano"), "score")
        .agg(count_if(paid).alias("paid"), count_if(~paid).alias("unpaid"))
    )
    cumulative_counts = over_large_groups(
        counts_by_score,
        ["ano"],
        ["score"],
        lambda df, windows: windows.sums(df, running={"unpaid_so_far": unpaid}),
    )
    u_statistic = F.sum(paid * (col("unpaid_so_far") - unpaid / 2))
    return cumulative_counts.groupBy("ano").agg(
        F.sum(paid).alias("paid_count"),
        F.sum(unpaid).alias("unpaid_count"),
        ratio(u_statistic, F.sum(paid).cast("double") * F.sum(unpaid)).alias("auc"),
    )


def estimate_survival_curve(
    ledger: Ledger, observed_until: date, period_days: int = 30
) -> DataFrame:
    """Return the Kaplan-Meier estimate of the unpaid share per nature, after each period with a payment.

    Cancelled certificates are censored on their cancellation date, and open ones on ``observed_until``.
    """
    status = col("status_name")
    end_date = when(is_settled(status), col("status_on")).otherwise(lit(observed_until))
    period_counts = (
        ledger.with_status(ledger.certificates)
        .withColumn("days", datediff(end_date, "registered_on"))
        .filter(col("days") >= 0)
        .groupBy(
            "idnaturezadivida",
            int_div(col("days"), period_days).cast("int").alias("period_no"),
        )
        .agg(count("*").alias("ended"), count_if(is_paid(status)).alias("paid_count"))
    )
    # Window partitions stay small because the valid date range limits the number of periods per nature.
    nature_window = Window.partitionBy("idnaturezadivida")
    survival_probability = product(1 - col("paid_count") / col("at_risk")).over(
        nature_window.orderBy("period_no")
    )
    return (
        period_counts.withColumn(
            "at_risk", F.sum("ended").over(nature_window.orderBy(desc("period_no")))
        )
        .filter(col("paid_count") > 0)
        .select(
            "idnaturezadivida",
            "period_no",
            "at_risk",
            "paid_count",
            survival_probability.alias("unpaid_share"),
        )
    )
