"""Streaming jobs for the update feed, which contains late, duplicate and out-of-order rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, struct, when

from arrears.functions.dates import parse_day
from arrears.functions.numbers import money_sum, overflows_money, to_money
from arrears.plans.ledger import Ledger
from arrears.plans.versions import get_update_versions
from arrears.sources.extracts import SCHEMAS, Extracts
from arrears.streaming.job import StreamJob


def _deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate on ``src_pos``, which a redelivered row keeps no matter how late it arrives.

    Spark's streaming deduplication shuffles all copies of a row to one task. Each Arrow batch is deduplicated first,
    so that a producer repeatedly sending the same row can't overload that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["src_pos"], return_index=True)
            yield batch.take(first_indices)

    return updates.mapInArrow(deduplicate_batches, updates.schema).dropDuplicates(
        ["src_pos"]
    )


def _delay_days(status_day: Column) -> Column:
    return datediff(col("received_at").cast("date"), status_day)


class UpdateIngestion(StreamJob):
    """Deduplicates the feed, records each row's arrival delay, and accepts it or quarantines it with a reason."""

    caches_batch = True

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        schema = f"{SCHEMAS['certificate_updates']}, outcome string, delay_days int"
        self.accepted = self._table("accepted_updates", schema)
        self.quarantine = self._table("refused_updates", schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        status_day = parse_day(col("datsituacao"))
        outcome = (
            when(col("numcda").isNull(), "no_number")
            .when(col("anoinscricao").isNull(), "no_year")
            .when(status_day.isNull(), "bad_date")
            .when(overflows_money(col("valsaldo")), "bad_balance")
            .otherwise("accepted")
        )
        return _deduplicate_updates(stream_df).withColumns(
            {"outcome": outcome, "delay_days": _delay_days(status_day)}
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.accepted.write(batch_df.filter(col("outcome") == "accepted"), batch_id)
        self.quarantine.write(batch_df.filter(col("outcome") != "accepted"), batch_id)

    def result(self) -> DataFrame:
        all_updates = self.accepted.read().unionByName(self.quarantine.read())
        return all_updates.select("src_pos", "numcda", "outcome", "delay_days")


class CurrentStatus(StreamJob):
    """Maintains each certificate's latest status and balance. An older update never overwrites a newer one."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.current = self._keyed_table(
            "current_status",
            "numcda bigint, codsituacaocda bigint, balance decimal(18,2), "
            "status_time timestamp_ntz, update_count bigint",
            ["numcda"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        update = struct(
            "status_time",
            "src_pos",
            "codsituacaocda",
            to_money(col("valsaldo")).alias("balance"),
        )
        return (
            _deduplicate_updates(
                get_update_versions(stream_df).select(
                    "src_pos", "numcda", update.alias("update")
                )
            )
            .groupBy("numcda")
            .agg(F.max("update").alias("latest"), count("*").alias("update_count"))
            .select("numcda", "latest.*", "update_count")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.current.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.current.read()


class DailyStatusTotals(StreamJob):
    """Aggregates updates by status and effective date, revising past totals when late data arrives."""

    output_mode = "update"

    def __init__(self, extracts: Extracts, location: str):
        super().__init__(extracts.spark, location)
        self._ledger = Ledger(extracts)
        self.totals = self._keyed_table(
            "daily_status_totals",
            "status_day date, status_name string, update_count bigint, total_balance decimal(28,2), late_count bigint",
            ["status_day", "status_name"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        status_day = col("status_time").cast("date")
        updates = self._ledger.with_status(get_update_versions(stream_df)).select(
            "src_pos",
            status_day.alias("status_day"),
            "status_name",
            to_money(col("valsaldo")).alias("balance"),
            (_delay_days(status_day) > 1).alias("late"),
        )
        return (
            _deduplicate_updates(updates)
            .groupBy("status_day", "status_name")
            .agg(
                count("*").alias("update_count"),
                money_sum("balance").alias("total_balance"),
                count_if("late").alias("late_count"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()
