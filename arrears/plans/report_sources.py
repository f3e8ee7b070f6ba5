"""Data sources for reports and search, backed by either the stored warehouse or the raw extracts.

Both return the same results. With the extracts, a certificate row represents all of its facts until a report
needs them individually, so aggregations avoid the join fan-out over scores and debtors.
"""

import math
from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest, lit

from arrears.functions.labels import tax_category
from arrears.functions.numbers import to_money
from arrears.operators.frames import union_all
from arrears.operators.joins import (
    KeyFilter,
    broadcast_if_small,
    null_safe_join,
    salted_join,
)
from arrears.sources.extracts import Extracts
from arrears.warehouse.facts import FACT_ORDER, Attachments
from arrears.warehouse.schema import StarSchema


class ReportSource(ABC):
    """A source of debts, natures and statuses. Each debt maps to one or more facts that differ in score and debtor."""

    debts: (
        DataFrame  # src_pos, numcda, nature_key, status_key, ano_inscricao, valor_saldo
    )
    natures: DataFrame  # nature_key, name
    statuses: DataFrame  # status_key, status_code, status_name
    fact_order: tuple[str, ...]  # sort columns that reproduce fact ID order

    @abstractmethod
    def counted(self, debts: DataFrame) -> DataFrame:
        """Add ``fact_count``, the number of facts that each of the given debts represents."""

    @abstractmethod
    def facts(self, debts: DataFrame, few: bool = False) -> DataFrame:
        """Expand debts into facts with ``prob_recuperacao``. Set ``few`` if ``debts`` is small and materialized."""

    def debts_around(
        self, min_balance: float | None, max_balance: float | None
    ) -> DataFrame:
        """Return a superset of the debts within the balance bounds, applying only filters that can be pushed down."""
        return self.debts

    def with_nature(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add ``name`` and ``category``; by default, drop rows with an unknown nature."""
        natures = self.natures.withColumn("category", tax_category(col("name")))
        return null_safe_join(df, natures, "nature_key", how)

    def with_status(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add ``status_code``, ``status_name`` and ``status_known``; by default, drop rows with an unknown status."""
        return null_safe_join(
            df, self.statuses.withColumn("status_known", lit(True)), "status_key", how
        )


class WarehouseSource(ReportSource):
    """A report source that reads only the warehouse tables. Each debt is exactly one fact."""

    fact_order = ("src_pos",)

    def __init__(self, star: StarSchema):
        self.debts = star.fact.select(
            col("id_divida_ativa").alias("src_pos"),
            col("num_cda_nk").alias("numcda"),
            col("id_natureza_sk").alias("nature_key"),
            col("id_situacao_sk").alias("status_key"),
            "ano_inscricao",
            "valor_saldo",
            "prob_recuperacao",
        )
        natures = star.nature.select("id_natureza_sk", "nome_natureza")
        statuses = star.status.select(
            "id_situacao_sk", "cod_situacao_nk", "nome_situacao"
        )
        self.natures = broadcast_if_small(natures).toDF("nature_key", "name")
        self.statuses = broadcast_if_small(statuses).toDF(
            "status_key", "status_code", "status_name"
        )

    def counted(self, debts: DataFrame) -> DataFrame:
        return debts.withColumn("fact_count", lit(1))

    def facts(self, debts: DataFrame, few: bool = False) -> DataFrame:
        return debts


def count_facts_per_certificate(extracts: Extracts) -> DataFrame:
    """Return the ``fact_count`` of each ``numcda`` whose rows fan out to more than one fact."""
    tables = ("recovery_scores", "debtor_links")
    references = union_all(
        extracts[table].select("numcda", lit(True).alias(table)) for table in tables
    )
    score_count, link_count = (greatest(count(table), lit(1)) for table in tables)
    return (
        references.groupBy("numcda")
        .agg((score_count * link_count).alias("fact_count"))
        .filter(col("fact_count") > 1)
    )


class ExtractSource(ReportSource):
    """A report source that reads the extracts as a load would, without building or validating the warehouse.

    Pass ``fact_counts`` to reuse a precomputed result of :func:`count_facts_per_certificate`.
    """

    fact_order = FACT_ORDER

    def __init__(self, extracts: Extracts, fact_counts: DataFrame | None = None):
        self._extracts = extracts
        self._counts = fact_counts
        self.debts = self.debts_around(None, None)

    def debts_around(
        self, min_balance: float | None, max_balance: float | None
    ) -> DataFrame:
        # A filter on the rounded balance can't be pushed down, so filter the raw balance with bounds one cent wider.
        certificates = self._extracts["certificates"]
        if min_balance is not None and math.isfinite(min_balance):
            certificates = certificates.filter(col("valsaldo") >= min_balance - 0.01)
        if max_balance is not None and math.isfinite(max_balance):
            certificates = certificates.filter(col("valsaldo") <= max_balance + 0.01)
        return certificates.select(
            "src_pos",
            "numcda",
            col("idnaturezadivida").alias("nature_key"),
            col("codsituacaocda").alias("status_key"),
            col("anoinscricao").alias("ano_inscricao"),
            to_money(col("valsaldo")).alias("valor_saldo"),
        )

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "ExtractSource":
        return cls(Extracts.from_parquet(spark, folder))

    @cached_property
    def natures(self) -> DataFrame:
        natures = self._extracts.code_list("debt_natures", "idnaturezadivida")
        return natures.select("idnaturezadivida", "nomnaturezadivida").toDF(
            "nature_key", "name"
        )

    @cached_property
    def statuses(self) -> DataFrame:
        return self._extracts.code_list("debt_statuses", "codsituacaocda").select(
            col("codsituacaocda").alias("status_key"),
            col("codsituacaocda").alias("status_code"),
            col("nomsituacaocda").alias("status_name"),
        )

    def counted(self, debts: DataFrame) -> DataFrame:
        fact_counts = (
            count_facts_per_certificate(self._extracts)
            if self._counts is None
            else self._counts
        )
        hot_keys = self._extracts.hot_keys("certificates", "numcda")
        return salted_join(
            debts, fact_counts, "numcda", "left", left_hot=hot_keys
        ).fillna(1, "fact_count")

    def facts(self, debts: DataFrame, few: bool = False) -> DataFrame:
        attachments = Attachments.of(
            self._extracts, debts, KeyFilter(debts, "numcda") if few else None
        )
        return attachments.pair(debts).drop("idpessoa")
