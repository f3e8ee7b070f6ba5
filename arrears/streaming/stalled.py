"""Flag certificates whose collection has stalled."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    datediff,
    floor,
    inline,
    lead,
    lit,
    struct,
    unix_date,
    when,
)

from arrears.functions.labels import is_settled
from arrears.operators.joins import KeyFilter
from arrears.plans.ledger import Ledger
from arrears.plans.versions import get_update_versions
from arrears.sources.extracts import Extracts
from arrears.streaming.job import StreamJob


class StalledCertificates(StreamJob):
    """Flags each update that left a certificate unsettled and was followed by more than ``idle_days`` of inactivity.

    Updates are bucketed into tumbling windows (spans) of ``idle_days``. A longer gap cannot fit inside one span, so
    each span stores only its first update date and its last update, however many updates it has. Flags are recomputed
    and upserted for every certificate in a batch, which lets a late update retract or correct a flag.

    Inactivity after the last update is computed at read time, so ``as_of`` can advance between runs.
    """

    def __init__(
        self, extracts: Extracts, location: str, as_of: date, idle_days: int = 90
    ):
        super().__init__(extracts.spark, location)
        self._ledger = Ledger(extracts)
        self._as_of = as_of
        self._idle_days = idle_days
        self.spans = self._table(
            "update_spans",
            "numcda bigint, span bigint, first_day date, "
            "last struct<status_time: timestamp_ntz, src_pos: bigint, settled: boolean>",
        )
        self.flags = self._keyed_table(
            "stall_flags",
            "numcda bigint, silences array<struct<idle_since: date, resumed_on: date>>",
            ["numcda"],
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        status_day = col("status_time").cast("date")
        updates = self._ledger.with_status(get_update_versions(batch_df)).select(
            "numcda",
            floor(unix_date(status_day) / self._idle_days).alias("span"),
            status_day.alias("first_day"),
            struct(
                "status_time",
                "src_pos",
                is_settled(col("status_name")).alias("settled"),
            ).alias("last"),
        )
        batch_spans = self.spans.write(_merge_spans(updates), batch_id)
        prior_spans = KeyFilter(batch_spans, "numcda").narrow(
            self.spans.read(before=batch_id)
        )
        spans = _merge_spans(
            batch_spans.unionByName(
                prior_spans.join(batch_spans, "numcda", "left_semi")
            ).repartition("numcda")
        )

        idle_since = col("last.status_time").cast("date")
        resumed_on = col("resumed_on")
        is_stall_candidate = ~col("last.settled") & (
            resumed_on.isNull() | (datediff(resumed_on, idle_since) > self._idle_days)
        )
        # The valid date range bounds the number of spans per certificate, and therefore the size of this list.
        idle_periods = collect_list(
            when(is_stall_candidate, struct(idle_since.alias("idle_since"), resumed_on))
        )
        certificate_window = Window.partitionBy("numcda").orderBy("span")
        spans_with_next = spans.withColumn(
            "resumed_on", lead("first_day").over(certificate_window)
        )
        self.flags.write(
            spans_with_next.groupBy("numcda").agg(idle_periods.alias("silences")),
            batch_id,
        )

    def result(self) -> DataFrame:
        idle_days = datediff(coalesce("resumed_on", lit(self._as_of)), "idle_since")
        idle_periods = (
            self.flags.read()
            .select("numcda", inline("silences"))
            .withColumn("idle_days", idle_days)
        )
        return idle_periods.filter(col("idle_days") > self._idle_days)


def _merge_spans(spans: DataFrame) -> DataFrame:
    return spans.groupBy("numcda", "span").agg(
        F.min("first_day").alias("first_day"), F.max("last").alias("last")
    )
