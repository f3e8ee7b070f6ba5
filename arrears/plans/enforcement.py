"""Judicial enforcement of debt in collection: limitation periods and batching of certificates into court filings."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    greatest,
    lit,
    when,
    year,
)

from arrears.functions.numbers import MONEY_TOTAL, ceil_div, money_sum
from arrears.operators.windows import GroupWindows, over_groups
from arrears.plans.ledger import Ledger, oldest_first

LIMITATION_YEARS = 5


def _expiry_date(years: int) -> Column:
    return add_months(greatest("status_on", "registered_on"), 12 * years)


def limitation_schedule(
    ledger: Ledger, as_of: date, years: int = LIMITATION_YEARS
) -> DataFrame:
    """Aggregate debt in collection by tax category and the year its limitation period expires.

    The period starts at the later of the status change date and the registration date.
    ``lapsed`` is true if it expired before ``as_of``. Without a valid date, ``lapse_year`` and ``lapsed`` are null.
    """
    expiry_date = _expiry_date(years)
    return (
        ledger.with_nature(ledger.with_score(ledger.in_collection))
        .groupBy(
            "category",
            year(expiry_date).alias("lapse_year"),
            (expiry_date < lit(as_of)).alias("lapsed"),
        )
        .agg(
            count("*").alias("certificate_count"),
            money_sum("balance").alias("total_balance"),
            F.sum(col("balance") * col("score")).alias("expected_amount"),
        )
    )


def court_filings(
    ledger: Ledger,
    as_of: date,
    worth_suing: Decimal = Decimal(10_000),
    per_filing: int = 50,
    years: int = LIMITATION_YEARS,
) -> DataFrame:
    """Assign a ``filing_no`` to certificates in collection whose debtor's ``claimable_total`` reaches ``worth_suing``.

    A claim is ``time_barred`` if it has expired as defined in :func:`limitation_schedule`; claims without a valid
    date never expire. Time-barred claims are returned, but have no filing and are excluded from
    ``claimable_total``. Each filing holds up to ``per_filing`` certificates, oldest enrolment first.
    """
    is_claimable = ~col("time_barred")

    def add_rank_and_total(df: DataFrame, windows: GroupWindows) -> DataFrame:
        claimable_balance = when(is_claimable, col("balance")).otherwise(0)
        return windows.sums(
            df,
            running={"place": is_claimable.cast("int")},
            total={"claimable_total": claimable_balance},
        )

    time_barred = coalesce(_expiry_date(years) < lit(as_of), lit(False)).alias(
        "time_barred"
    )
    claims = ledger.with_debtors(
        ledger.in_collection.select("numcda", "anoinscricao", "balance", time_barred)
    )
    ranked_claims = over_groups(
        claims, ledger.busy_debtors, oldest_first(), add_rank_and_total
    )
    return ranked_claims.filter(col("claimable_total") >= worth_suing).select(
        "idpessoa",
        "numcda",
        when(is_claimable, ceil_div(col("place"), per_filing)).alias("filing_no"),
        "time_barred",
        "anoinscricao",
        "balance",
        col("claimable_total").cast(MONEY_TOTAL),
    )
