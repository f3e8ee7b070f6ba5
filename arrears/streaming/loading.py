"""Incrementally load warehouse tables and aggregates as certificates and debtor links arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from arrears.functions.numbers import money_sum
from arrears.operators.joins import KeyFilter
from arrears.plans.report_sources import ExtractSource, count_facts_per_certificate
from arrears.plans.reports import nature_totals
from arrears.sources.extracts import SCHEMAS, Extracts
from arrears.sources.scratch import materialize
from arrears.streaming.job import StreamJob
from arrears.warehouse import dimensions
from arrears.warehouse.facts import DimensionKeys, build_facts, fact_rejection_reason
from arrears.warehouse.schema import DEBTOR, FACT_FIELDS


class FactLoad(StreamJob):
    """Builds facts from incoming certificates and quarantines those that violate a constraint.

    The other extracts are static and produce the same surrogate keys as a full load. Streamed facts have no ID; they
    keep the ``src_pos`` of their certificate row.
    """

    caches_batch = True

    def __init__(self, extracts: Extracts, location: str):
        super().__init__(extracts.spark, location)
        self._extracts = extracts
        self._keys = DimensionKeys.assign(extracts)
        self.facts = self._table("facts", f"src_pos bigint, {FACT_FIELDS}")
        self.quarantine = self._table(
            "refused_certificates", f"{SCHEMAS['certificates']}, reason string"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.withColumn("reason", fact_rejection_reason())
        self.quarantine.write(batch_df.filter(col("reason").isNotNull()), batch_id)
        valid_df = batch_df.filter(col("reason").isNull())
        self.facts.write(
            build_facts(
                valid_df, self._extracts, self._keys, KeyFilter(valid_df, "numcda")
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.facts.read()


class DebtorDimension(StreamJob):
    """Adds newly linked persons to the debtor dimension. Surrogate keys are contiguous and never change."""

    def __init__(self, extracts: Extracts, location: str):
        super().__init__(extracts.spark, location)
        self._persons = dimensions.union_persons(extracts)
        self.debtors = self._table(DEBTOR.name, DEBTOR.columns)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_debtors = dimensions.build_new_debtor_rows(
            batch_df, self.debtors.read(before=batch_id), self._persons
        )
        if new_debtors is not None:
            self.debtors.write(new_debtors, batch_id)

    def result(self) -> DataFrame:
        return self.debtors.read().select(
            "id_pessoa_nk", "id_devedor_sk", "nome", "documento", "tipo_pessoa"
        )


class NatureTotals(StreamJob):
    """Maintains counts and balances by debt nature, adding each batch's aggregates to the stored totals."""

    caches_batch = True

    def __init__(self, extracts: Extracts, location: str):
        super().__init__(extracts.spark, location)
        self._extracts = extracts
        self._fact_counts = materialize(count_facts_per_certificate(extracts))
        schema = "name string, quantidade bigint, saldo decimal(28,2)"
        self.totals = self._keyed_table("nature_totals", schema, ["name"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.drop("datsituacao", "datcadastramento")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        fact_counts = KeyFilter(batch_df, "numcda").narrow(self._fact_counts)
        batch_totals = nature_totals(
            ExtractSource(self._extracts.replacing(certificates=batch_df), fact_counts)
        )
        by_name = (
            self.totals.read(before=batch_id).unionByName(batch_totals).groupBy("name")
        )
        self.totals.write(
            by_name.agg(
                F.sum("quantidade").alias("quantidade"),
                money_sum("saldo").alias("saldo"),
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.totals.read()
