"""Certificate change history, reconstructed from certificate versions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    last_day,
    lead,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StructType

from arrears.functions.dates import month_number, month_start
from arrears.functions.labels import CANCELLED, PAID
from arrears.functions.numbers import money_sum, money_sum_or_zero, ratio, to_money
from arrears.operators.frames import sum_or_zero, union_all
from arrears.operators.markov import absorption_probabilities
from arrears.operators.windows import GroupWindows, WindowLogic, over_groups
from arrears.plans.ledger import Ledger
from arrears.plans.versions import (
    VERSION_ORDER,
    get_all_versions,
    get_latest_versions,
    find_hot_update_keys,
    get_initial_versions,
    get_update_versions,
)
from arrears.sources.extracts import CERTIFICATE_FIELDS, Extracts
from arrears.sources.scratch import materialize


def _apply_version_window(
    extracts: Extracts, versions: DataFrame, window_fn: WindowLogic
) -> DataFrame:
    return over_groups(
        versions, find_hot_update_keys(extracts), VERSION_ORDER, window_fn
    )


def build_status_periods(extracts: Extracts) -> DataFrame:
    """Collapse each certificate's consecutive versions with the same status into validity periods (SCD Type 2)."""
    status_code = col("codsituacaocda")

    def find_periods(versions: DataFrame, windows: GroupWindows) -> DataFrame:
        versions = windows.numbered(versions, "place", out_of="versions")
        versions = windows.previous(versions, "before", "codsituacaocda")
        starts = versions.filter(
            col("before").isNull()
            | ~status_code.eqNullSafe(col("before.codsituacaocda"))
        )
        return windows.following(
            windows.numbered(starts, "period_no"), "next", "place", "status_time"
        )

    return _apply_version_window(
        extracts, get_all_versions(extracts, status_code), find_periods
    ).select(
        "numcda",
        col("period_no").cast("int"),
        status_code,
        col("status_time").alias("valid_from"),
        col("next.status_time").alias("valid_to"),
        col("next").isNull().alias("is_current"),
        (coalesce("next.place", col("versions") + 1) - col("place")).alias(
            "version_count"
        ),
    )


def detect_field_changes(extracts: Extracts) -> DataFrame:
    """Return an audit trail with one row per field changed by an update, with the raw old and new values as strings.

    Only updates are reported, so ``src_pos`` is a position in the update feed. The extract row serves as a baseline
    for comparison but is never reported as a change, even if an update predates it.
    """
    fields = [
        name
        for name in StructType.fromDDL(CERTIFICATE_FIELDS).names
        if name != "numcda"
    ]
    versions = get_all_versions(extracts, *fields)

    def diff_field(field: str) -> Column:
        old = col("before")[field].cast("string")
        new = col(field).cast("string")
        change = struct(
            lit(field).alias("column_name"),
            old.alias("old_value"),
            new.alias("new_value"),
        )
        return when(~old.eqNullSafe(new), change)

    lagged = _apply_version_window(
        extracts, versions, lambda df, windows: windows.previous(df, "before", *fields)
    )
    changes = inline(array_compact(array(*map(diff_field, fields))))
    return lagged.filter(col("is_update") & col("before").isNotNull()).select(
        "numcda", "src_pos", col("status_time").alias("changed_at"), changes
    )


def count_status_transitions(extracts: Extracts) -> DataFrame:
    """Count the transitions between each pair of status codes, skipping versions with a null code."""
    versions = get_all_versions(extracts, "codsituacaocda").filter(
        col("codsituacaocda").isNotNull()
    )
    lagged = _apply_version_window(
        extracts,
        versions,
        lambda df, windows: windows.previous(df, "before", "codsituacaocda"),
    )
    outgoing_total = F.sum("move_count").over(Window.partitionBy("from_code"))
    return (
        lagged.withColumns(
            {
                "from_code": col("before.codsituacaocda"),
                "to_code": col("codsituacaocda"),
            }
        )
        .filter(col("from_code") != col("to_code"))
        .groupBy("from_code", "to_code")
        .agg(
            count("*").alias("move_count"),
            count_distinct("numcda").alias("certificate_count"),
        )
        .withColumn("move_share", ratio(col("move_count"), outgoing_total))
    )


def estimate_payment_probability(extracts: Extracts) -> DataFrame:
    """Estimate each status's probability of payment before cancellation, using a Markov chain of past transitions."""
    transitions = materialize(count_status_transitions(extracts))
    sources = transitions.select(col("from_code").alias("codsituacaocda"), "move_count")
    targets = transitions.select(col("to_code").alias("codsituacaocda"))
    codes = (
        union_all([sources, targets])
        .groupBy("codsituacaocda")
        .agg(sum_or_zero("move_count").alias("move_count"))
    )

    payoff = when(col("status_name") == PAID, 1.0).when(
        col("status_name") == CANCELLED, 0.0
    )
    states = Ledger(extracts).with_status(codes).withColumn("payoff", payoff)
    states = materialize(states.withColumnRenamed("codsituacaocda", "state"))
    chain = transitions.select("from_code", "to_code", "move_share").toDF(
        "source", "target", "probability"
    )
    return states.join(
        absorption_probabilities(chain, states.select("state", "payoff")), "state"
    ).select(
        col("state").alias("codsituacaocda"),
        "move_count",
        coalesce("payoff", "chance").alias("p_paid"),
    )


def build_month_end_snapshots(extracts: Extracts, year: int) -> DataFrame:
    """Return the certificate count and total balance per status code as of each month end in ``year``."""
    january, december = year * 12, year * 12 + 11
    versions = get_all_versions(
        extracts, "codsituacaocda", to_money(col("valsaldo")).alias("balance")
    )
    # Clamp earlier and undated versions to January, so at most twelve rows per certificate survive deduplication.
    versions = versions.withColumn(
        "first_month", greatest(month_number(col("status_time")), lit(january))
    )
    monthly_versions = get_latest_versions(
        versions.filter(col("first_month") <= december), "first_month"
    )
    next_start = lead("first_month", default=december + 1).over(
        Window.partitionBy("numcda").orderBy("first_month")
    )
    intervals = (
        monthly_versions.withColumn("last_month", next_start - 1)
        .groupBy("codsituacaocda", "first_month", "last_month")
        .agg(count("*").alias("certificates"), F.sum("balance").alias("balance"))
    )
    return (
        intervals.withColumn("month", explode(sequence("first_month", "last_month")))
        .groupBy(
            last_day(month_start(col("month"))).alias("month_end"), "codsituacaocda"
        )
        .agg(
            F.sum("certificates").alias("certificate_count"),
            money_sum("balance").alias("total_balance"),
        )
    )


def compute_balance_rollforward(extracts: Extracts) -> DataFrame:
    """Roll the extract's opening balance forward through all updates, split into new debt, increases and decreases.

    Certificates are grouped by the debt nature of their latest version. Null balances are treated as zero.
    """
    balance = coalesce(to_money(col("valsaldo")), lit(0)).alias("balance")
    version = struct(*VERSION_ORDER, "idnaturezadivida", balance)
    initial_versions = get_initial_versions(extracts["certificates"]).select(
        "numcda", version.alias("opening")
    )
    latest_updates = get_latest_versions(
        get_update_versions(extracts["certificate_updates"])
    )
    updates = latest_updates.select("numcda", version.alias("update"))
    certificates = initial_versions.join(updates, "numcda", "full").withColumn(
        "last", greatest("opening", "update")
    )

    opening = col("opening.balance")
    closing = col("last.balance")
    return certificates.groupBy(
        col("last.idnaturezadivida").alias("idnaturezadivida")
    ).agg(
        money_sum_or_zero(opening).alias("opening_balance"),
        money_sum_or_zero(when(opening.isNull(), closing)).alias("new_balance"),
        money_sum_or_zero(when(closing > opening, closing - opening)).alias(
            "increases"
        ),
        money_sum_or_zero(when(closing < opening, opening - closing)).alias(
            "decreases"
        ),
        money_sum_or_zero(closing).alias("closing_balance"),
    )
