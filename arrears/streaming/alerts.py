"""Alert once for each debtor whose enrolled debt reaches a threshold."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from arrears.functions.numbers import money_sum, to_money
from arrears.operators.joins import KeyFilter, salted_join
from arrears.plans.ledger import Ledger
from arrears.session import map_concurrently
from arrears.sources.extracts import Extracts
from arrears.sources.scratch import materialize
from arrears.streaming.job import StreamJob

_TOTALS_SCHEMA = (
    "idpessoa bigint, certificate_count bigint, total_balance decimal(28,2)"
)


class DebtorAlerts(StreamJob):
    """Maintains running totals per debtor and writes an alert in the batch where a total reaches ``threshold``.

    Each certificate contributes the maximum positive balance among its rows. Totals therefore never decrease, so a
    debtor crosses the threshold at most once.
    """

    def __init__(
        self, extracts: Extracts, location: str, threshold: Decimal = Decimal(100_000)
    ):
        super().__init__(extracts.spark, location)
        self._ledger = Ledger(extracts)
        self._threshold = threshold
        self.amounts = self._keyed_table(
            "certificate_amounts", "numcda bigint, amount decimal(18,2)", ["numcda"]
        )
        self.totals = self._keyed_table("debtor_totals", _TOTALS_SCHEMA, ["idpessoa"])
        self.alerts = self._table("debtor_alerts", _TOTALS_SCHEMA)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        increased_amounts = materialize(self._raised_amounts(batch_df, batch_id))
        totals = materialize(self._new_totals(increased_amounts, batch_id))
        was_below_threshold = col("balance_before") < self._threshold
        new_alerts = totals.filter(
            was_below_threshold & (col("total_balance") >= self._threshold)
        )
        writes = [
            (self.amounts, increased_amounts),
            (self.totals, totals),
            (self.alerts, new_alerts),
        ]
        map_concurrently(
            self.spark, lambda write: write[0].write(write[1], batch_id), writes
        )

    def result(self) -> DataFrame:
        """Return alerted debtors with their current totals, including amounts received after the alert."""
        return self.totals.read().filter(col("total_balance") >= self._threshold)

    def _raised_amounts(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return certificates that are new or whose amount increased, with the previous value as ``amount_before``."""
        balances = batch_df.select(
            "numcda", to_money(col("valsaldo")).alias("balance")
        ).dropna()
        incoming_df = (
            balances.filter(col("balance") > 0)
            .groupBy("numcda")
            .agg(F.max("balance").alias("amount"))
        )
        incoming_df = materialize(incoming_df)
        existing_df = self.amounts.read(
            before=batch_id, only=KeyFilter(incoming_df, "numcda")
        ).toDF("numcda", "amount_before")
        return incoming_df.join(existing_df, "numcda", "left").filter(
            col("amount") > coalesce("amount_before", lit(0))
        )

    def _new_totals(self, increased_amounts: DataFrame, batch_id: int) -> DataFrame:
        links = KeyFilter(increased_amounts, "numcda").narrow(
            self._ledger.extracts["debtor_links"]
        )
        links = links.select("numcda", "idpessoa").dropna().distinct()
        debtor_amounts = salted_join(
            links,
            increased_amounts,
            "numcda",
            left_hot=self._ledger.crowded_certificates,
        )
        deltas = debtor_amounts.groupBy("idpessoa").agg(
            count_if(col("amount_before").isNull()).alias("count_added"),
            money_sum(col("amount") - coalesce("amount_before", lit(0))).alias(
                "balance_added"
            ),
        )
        deltas = materialize(deltas)
        existing_df = self.totals.read(
            before=batch_id, only=KeyFilter(deltas, "idpessoa")
        )
        joined_df = deltas.join(
            existing_df.toDF("idpessoa", "count_before", "balance_before"),
            "idpessoa",
            "left",
        ).fillna(0)
        return joined_df.select(
            "idpessoa",
            "balance_before",
            (col("count_before") + col("count_added")).alias("certificate_count"),
            (col("balance_before") + col("balance_added")).alias("total_balance"),
        )
