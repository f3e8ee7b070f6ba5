"""Certificate portfolio analytics: composition, aging, growth and concentration."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    grouping_id,
    lag,
    lead,
    left,
    lit,
    log10,
    posexplode,
    sequence,
    sqrt,
    when,
)

from arrears.functions.dates import month_number, month_start
from arrears.functions.labels import is_settled
from arrears.functions.numbers import (
    MONEY_TOTAL,
    ceil_div,
    money_sum,
    ratio,
    to_cents,
    int_div,
)
from arrears.operators.joins import lookup_join
from arrears.operators.quantiles import places_within, quantile, ranked_values
from arrears.operators.windows import GroupWindows, over_large_groups
from arrears.plans.ledger import Ledger
from arrears.sources.scratch import materialize

# Minimum age in years for each age band, oldest first.
AGE_BANDS = {"11+": 11, "6-10": 6, "2-5": 2, "0-1": 0}


def _count_and_balance_aggs() -> list[Column]:
    return [
        F.count("*").alias("certificate_count"),
        money_sum("balance").alias("total_balance"),
    ]


def cube(ledger: Ledger) -> DataFrame:
    """Aggregate counts and balances by category, status and year, including all subtotals.

    ``rolled_up`` is the grouping id (category = 4, status = 2, year = 1), which distinguishes subtotals from real nulls.
    """
    dimensions = ["category", "status_name", "ano"]
    enriched = ledger.with_status(
        ledger.with_nature(ledger.certificates)
    ).withColumnRenamed("anoinscricao", "ano")
    # Pre-aggregate before the cube to avoid expanding every certificate into eight rows.
    preaggregated = enriched.groupBy(*dimensions).agg(*_count_and_balance_aggs())
    totals = preaggregated.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("certificate_count").alias("certificate_count"),
        money_sum("total_balance").alias("total_balance"),
    )
    return totals.select("rolled_up", *dimensions, "certificate_count", "total_balance")


def build_aging_report(ledger: Ledger, as_of_year: int) -> DataFrame:
    """Aggregate the debt in collection by nature name and age band, with each band's share of the name's balance."""
    bands = [
        when(col("anoinscricao") <= as_of_year - min_age, band)
        for band, min_age in AGE_BANDS.items()
    ]
    nature_total = F.sum("total_balance").over(Window.partitionBy("name"))
    return (
        ledger.with_nature(ledger.in_collection)
        .groupBy("name", coalesce(*bands, lit("unknown")).alias("age_band"))
        .agg(*_count_and_balance_aggs())
        .withColumn("balance_share", ratio(col("total_balance"), nature_total))
    )


def count_monthly_registrations(ledger: Ledger) -> DataFrame:
    """Count registrations per month, filling gaps with zeros, and add the running and prior-year counts."""
    registered = ledger.certificates.filter(col("registered_on").isNotNull())
    totals = registered.groupBy(
        month_number(col("registered_on")).alias("active_month")
    ).agg(*_count_and_balance_aggs())

    # Both windows are unpartitioned, but the valid date range limits them to about 7,000 months.
    active_month = col("active_month")
    month_range = sequence(
        active_month,
        coalesce(
            lead(active_month).over(Window.orderBy(active_month)) - 1, active_month
        ),
    )
    months = totals.withColumn("months", month_range).withColumn(
        "month", explode("months")
    )
    count = when(col("month") == active_month, col("certificate_count")).otherwise(0)
    balance = coalesce(when(col("month") == active_month, col("total_balance")), lit(0))
    month_window = Window.orderBy("month")
    return months.select(
        month_start(col("month")).alias("month_start"),
        count.alias("certificate_count"),
        balance.cast(MONEY_TOTAL).alias("total_balance"),
        F.sum(count).over(month_window).alias("running_count"),
        lag(count, 12).over(month_window).alias("prior_year_count"),
    )


def compute_balance_concentration(ledger: Ledger) -> DataFrame:
    """Compute the exact Gini coefficient of balances and the share held by the top 1%, per tax category."""
    ranked = ranked_values(
        ledger.with_nature(ledger.outstanding, known_only=True), ["category"], "balance"
    )
    group_size = col("group_size")
    balance = col("balance")
    amount = balance * col("frequency")
    # In the sum of pairwise differences, a balance is added once per smaller value and subtracted once per larger one.
    rank_weight = (col("first_place") - 1) - (group_size - col("last_place"))
    top_percent_count = places_within(
        group_size - ceil_div(group_size, 100) + 1, group_size
    )
    return ranked.groupBy("category").agg(
        F.sum("frequency").alias("certificate_count"),
        money_sum(amount).alias("total_balance"),
        (ratio(F.sum(amount * rank_weight), F.sum(amount)) / F.sum("frequency")).alias(
            "gini"
        ),
        ratio(F.sum(balance * top_percent_count), F.sum(amount)).alias("top_share"),
    )


def find_balance_outliers(ledger: Ledger, iqr_multiplier: int = 3) -> DataFrame:
    """Return the certificates whose balance exceeds ``Q3 + iqr_multiplier * IQR`` for their nature and year."""
    group_keys = ["idnaturezadivida", "anoinscricao"]
    certificates = materialize(
        ledger.outstanding.select("numcda", *group_keys, "balance")
    )
    quartiles = (
        ranked_values(certificates, group_keys, "balance")
        .groupBy(*group_keys)
        .agg(
            quantile("balance", 1, 4).alias("q1"), quantile("balance", 3, 4).alias("q3")
        )
    )
    joined = lookup_join(
        certificates, materialize(quartiles), group_keys, spread_by="numcda"
    )
    return joined.filter(
        col("balance") > col("q3") + (col("q3") - col("q1")) * iqr_multiplier
    )


def compute_benford_stats(ledger: Ledger) -> DataFrame:
    """Compare the leading-digit distribution of balances with Benford's law, per nature name.

    Assessed amounts roughly follow the law. A large ``z_score`` suggests flat rates, caps or fabricated amounts.
    """
    leading_digit = left(to_cents(col("balance")).cast("string"), lit(1)).cast("int")
    digit_counts = (
        ledger.with_nature(ledger.outstanding, known_only=True)
        .withColumn("leading", leading_digit)
        .groupBy("name")
        .agg(
            F.count("*").alias("size"),
            array(*[count_if(col("leading") == digit) for digit in range(1, 10)]).alias(
                "tally"
            ),
        )
    )
    digit = col("index") + 1
    count = col("certificate_count")
    observed = count / col("size")
    expected = log10(1 + 1 / digit)
    return digit_counts.select(
        "*", posexplode("tally").alias("index", "certificate_count")
    ).select(
        "name",
        digit.alias("digit"),
        count,
        observed.alias("observed_share"),
        expected.alias("expected_share"),
        ((observed - expected) / sqrt(expected * (1 - expected) / col("size"))).alias(
            "z_score"
        ),
    )


def compute_resolution_times(ledger: Ledger) -> DataFrame:
    """Compute the mean, median and p90 days from registration to payment or cancellation, per nature name."""
    settled = ledger.with_status(ledger.certificates).filter(
        is_settled(col("status_name"))
    )
    durations = ledger.with_nature(settled).withColumn(
        "days", datediff("status_on", "registered_on")
    )
    ranked = ranked_values(
        durations.filter(col("days") >= 0), ["name", "status_name"], "days"
    )
    return ranked.groupBy("name", "status_name").agg(
        F.sum("frequency").alias("certificate_count"),
        ratio(F.sum(col("days") * col("frequency")), F.sum("frequency")).alias(
            "mean_days"
        ),
        quantile("days", 1, 2).alias("median_days"),
        quantile("days", 9, 10).alias("p90_days"),
    )


def draw_audit_sample(ledger: Ledger, points: int = 500) -> DataFrame:
    """Draw a deterministic monetary-unit sample, with selection probability proportional to balance.

    The cumulative balance, ordered by certificate number, is split into ``points`` equal intervals, and the
    certificate at the midpoint of each interval is selected. All arithmetic is exact.
    """
    balance = col("balance")
    running_balance = col("running_balance")
    total = col("total")

    def add_totals(df: DataFrame, windows: GroupWindows) -> DataFrame:
        return windows.sums(
            df, running={"running_balance": balance}, total={"total": balance}
        )

    def count_points_up_to(amount: Column) -> Column:
        return int_div(amount * (2 * points) + total, total * 2)

    cumulative = over_large_groups(
        ledger.outstanding.select("numcda", "balance"), [], ["numcda"], add_totals
    )
    hits = (
        (
            count_points_up_to(running_balance)
            - count_points_up_to(running_balance - balance)
        )
        .cast("int")
        .alias("hits")
    )
    return cumulative.select(
        "numcda", "balance", running_balance.cast(MONEY_TOTAL), hits
    ).filter(col("hits") > 0)
