"""Debtor-level analyses. A certificate's debtors are jointly liable: each owes the full balance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    lit,
    sort_array,
    when,
)

from arrears.functions.labels import debtor_name
from arrears.functions.numbers import MONEY_TOTAL, money_sum, ratio, to_cents, int_div
from arrears.operators.joins import KeyFilter, lookup_join, salted_join
from arrears.operators.ranking import top_n_per_group
from arrears.operators.windows import GroupWindows, over_groups, over_large_groups
from arrears.plans.ledger import Ledger, oldest_first
from arrears.sources.scratch import materialize
from arrears.warehouse import dimensions

# The last six digits of a company's tax number (CNPJ) are the branch number and two check digits.
_BRANCH_SUFFIX = 10**6


def exposure(ledger: Ledger) -> DataFrame:
    """Return each debtor's outstanding balance, both in full and as equal shares that sum to the portfolio total.

    Shares are whole cents. Any remainder is allocated one cent each to the debtors with the lowest ids.
    """

    def number_debtors(df: DataFrame, windows: GroupWindows) -> DataFrame:
        return windows.numbered(df, "place", out_of="debtors")

    liabilities = ledger.with_debtors(ledger.outstanding.select("numcda", "balance"))
    numbered = over_groups(
        liabilities, ledger.crowded_certificates, ["idpessoa"], number_debtors
    )
    cents = to_cents(col("balance"))
    debtor_count = col("debtors")
    share = int_div(cents, debtor_count) + (col("place") <= cents % debtor_count).cast(
        "int"
    )
    return numbered.groupBy("idpessoa").agg(
        count("*").alias("certificate_count"),
        count_if(debtor_count > 1).alias("shared_count"),
        money_sum("balance").alias("full_balance"),
        (F.sum(share.cast("decimal(18,0)")) / 100)
        .cast(MONEY_TOTAL)
        .alias("apportioned_balance"),
    )


def largest_by_nature(ledger: Ledger, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` debtors by outstanding balance for each nature name, including debtor names."""
    totals = (
        ledger.with_nature(ledger.with_debtors(ledger.outstanding), known_only=True)
        .groupBy("name", "idpessoa")
        .agg(
            count("*").alias("certificate_count"),
            money_sum("balance").alias("total_balance"),
        )
    )
    top_debtors = materialize(
        top_n_per_group(
            totals, ["name"], [desc("total_balance"), "idpessoa"], limit, "debtor_rank"
        )
    )
    persons = KeyFilter(top_debtors, "idpessoa").narrow(
        dimensions.union_persons(ledger.extracts)
    )
    return top_debtors.join(
        dimensions.deduplicate_persons(persons), "idpessoa", "left"
    ).select(
        "name",
        "debtor_rank",
        "idpessoa",
        debtor_name(col("descnome")).alias("nome"),
        "certificate_count",
        "total_balance",
    )


def concentration(ledger: Ledger) -> DataFrame:
    """Rank all debtors by outstanding balance, with the cumulative share of the total at each rank."""
    total_balance = col("total_balance")

    def add_running_totals(df: DataFrame, windows: GroupWindows) -> DataFrame:
        return windows.sums(
            df,
            running={"debtor_rank": lit(1), "running": total_balance},
            total={"overall": total_balance},
        )

    liabilities = ledger.with_debtors(ledger.outstanding)
    totals = liabilities.groupBy("idpessoa").agg(
        money_sum("balance").alias("total_balance")
    )
    return over_large_groups(
        totals, [], [-total_balance, "idpessoa"], add_running_totals
    ).select(
        "idpessoa",
        "total_balance",
        "debtor_rank",
        ratio(col("running"), col("overall")).alias("cumulative_share"),
    )


def statements(ledger: Ledger) -> DataFrame:
    """Return each debtor's certificates, numbered oldest enrolment first, with a running balance."""

    def add_running_totals(df: DataFrame, windows: GroupWindows) -> DataFrame:
        return windows.sums(
            df,
            running={"line_no": lit(1), "running_balance": coalesce("balance", lit(0))},
        )

    lines = ledger.with_debtors(
        ledger.certificates.select("numcda", "anoinscricao", "balance")
    )
    return over_groups(
        lines, ledger.busy_debtors, oldest_first(), add_running_totals
    ).select(
        "idpessoa",
        "numcda",
        "line_no",
        "anoinscricao",
        "balance",
        col("running_balance").cast(MONEY_TOTAL),
    )


def company_groups(ledger: Ledger) -> DataFrame:
    """Aggregate each company's debt across its branches, counting shared certificates once."""
    branches = ledger.persons.filter(col("numcnpj") > 0).select(
        "idpessoa", int_div(col("numcnpj"), _BRANCH_SUFFIX).alias("cnpj_root")
    )
    liabilities = ledger.with_debtors(ledger.certificates.select("numcda", "balance"))
    branch_liabilities = salted_join(
        liabilities, branches, "idpessoa", left_hot=ledger.busy_debtors
    )
    # Grouping sets deduplicate each company's branches and certificates in a single pass.
    branch_keys = ["cnpj_root", "idpessoa"]
    certificate_keys = ["cnpj_root", "numcda"]
    grouped = branch_liabilities.groupingSets(
        [branch_keys, certificate_keys], "cnpj_root", "idpessoa", "numcda"
    )
    return (
        grouped.agg(F.max("balance").alias("balance"))
        .groupBy("cnpj_root")
        .agg(
            count("idpessoa").alias("debtor_count"),
            count("numcda").alias("certificate_count"),
            money_sum(when(col("numcda").isNotNull(), col("balance"))).alias(
                "total_balance"
            ),
        )
    )


def duplicate_enrolments(ledger: Ledger) -> DataFrame:
    """Map each duplicate certificate to the lowest-numbered one with the same debtor, nature, year and balance."""
    match_columns = ["idnaturezadivida", "anoinscricao", "balance"]
    dedup_keys = ["idpessoa", *match_columns]
    liabilities = materialize(
        ledger.with_debtors(
            ledger.outstanding.select("numcda", *match_columns).dropna()
        )
    )
    # Compare each certificate with the lowest number in its group to avoid a pairwise self-join.
    originals = (
        liabilities.groupBy(*dedup_keys)
        .agg(F.min("numcda").alias("original"), count("*").alias("alike"))
        .filter(col("alike") > 1)
    )
    return (
        lookup_join(liabilities, materialize(originals), dedup_keys, spread_by="numcda")
        .filter(col("original") < col("numcda"))
        .groupBy("numcda")
        .agg(F.min("original").alias("duplicate_of"), F.min("balance").alias("balance"))
    )


def nature_affinity(ledger: Ledger) -> DataFrame:
    """Return the debtor count, confidence and lift for each pair of nature names that share a debtor."""
    liabilities = ledger.with_nature(ledger.with_debtors(ledger.certificates)).filter(
        col("name").isNotNull()
    )
    # Basket size is bounded by the number of natures, and identical baskets are exploded into pairs only once.
    baskets = liabilities.groupBy("idpessoa").agg(
        sort_array(collect_set("name")).alias("names")
    )
    baskets = materialize(baskets.groupBy("names").agg(count("*").alias("debtors")))
    total_debtors = baskets.agg(F.sum("debtors")).first()[0]

    basket_items = baskets.withColumn("name_a", explode("names"))
    support_counts = basket_items.groupBy("name_a").agg(
        F.sum("debtors").alias("owing_a")
    )
    confidence = ratio(col("debtor_count"), col("owing_a"))
    return (
        basket_items.withColumn("name_b", explode(array_remove("names", col("name_a"))))
        .groupBy("name_a", "name_b")
        .agg(F.sum("debtors").alias("debtor_count"))
        .join(support_counts, "name_a")
        .join(support_counts.toDF("name_b", "owing_b"), "name_b")
        .select(
            "name_a",
            "name_b",
            "debtor_count",
            confidence.alias("confidence"),
            (confidence / ratio(col("owing_b"), lit(total_debtors))).alias("lift"),
        )
    )
