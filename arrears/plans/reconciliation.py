"""Reconcile report totals with each other and with the actual outstanding balance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from arrears.functions.numbers import MONEY_TOTAL, money_sum_or_zero
from arrears.operators.frames import sum_or_zero, union_all
from arrears.operators.ranking import keep_first
from arrears.plans.report_sources import ExtractSource, ReportSource
from arrears.plans.reports import fact_balance


def compute_join_fanout(source: ExtractSource) -> DataFrame:
    """Return the count and balance of distinct certificates, extract rows and fact rows per nature name."""
    keyed_debts = source.debts.filter(col("numcda").isNotNull())
    certificates = keep_first(keyed_debts, ["numcda"], ["src_pos"])
    is_certificate = col("fact_count").isNull()
    balance = col("valor_saldo")
    return (
        source.with_nature(union_all([source.counted(source.debts), certificates]))
        .groupBy("name")
        .agg(
            count_if(is_certificate).alias("certificate_count"),
            money_sum_or_zero(when(is_certificate, balance)).alias(
                "certificate_balance"
            ),
            count_if(~is_certificate).alias("source_rows"),
            money_sum_or_zero(when(~is_certificate, balance)).alias("source_balance"),
            sum_or_zero("fact_count").alias("fact_rows"),
            money_sum_or_zero(fact_balance()).alias("fact_balance"),
        )
        .withColumn(
            "overstated_balance",
            (col("fact_balance") - col("certificate_balance")).cast(MONEY_TOTAL),
        )
    )


def compute_report_coverage(source: ReportSource) -> DataFrame:
    """Return yearly fact counts (total, in nature reports, searchable) and the balance the nature reports omit."""
    fact_count = col("fact_count")
    has_known_nature = col("category").isNotNull()
    return (
        source.with_status(
            source.with_nature(source.counted(source.debts), "left"), "left"
        )
        .groupBy(col("ano_inscricao").alias("ano"))
        .agg(
            F.sum(fact_count).alias("fact_rows"),
            sum_or_zero(when(has_known_nature, fact_count)).alias("nature_rows"),
            sum_or_zero(when(has_known_nature & col("status_known"), fact_count)).alias(
                "searchable_rows"
            ),
            money_sum_or_zero(when(~has_known_nature, fact_balance())).alias(
                "hidden_balance"
            ),
        )
    )
