"""Deduplicated views of the extracts, used as the input to the analyses.

Unlike the warehouse fact tables, the ledger has one row per certificate, so balances sum without double counting.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from arrears.functions.dates import parse_day
from arrears.functions.labels import IN_COLLECTION, OTHER_CATEGORY, tax_category
from arrears.functions.numbers import to_money
from arrears.operators.joins import null_safe_join, salted_join
from arrears.operators.ranking import keep_first
from arrears.operators.skew import HotKeys
from arrears.sources.extracts import Extracts
from arrears.warehouse import dimensions


def oldest_first() -> list[Column | str]:
    """Return sort keys that order certificates by enrolment year (nulls last), then by certificate number."""
    return [col("anoinscricao").isNull(), "anoinscricao", "numcda"]


class Ledger:
    """Lazy views of the extracts, deduplicated by keeping the first row per key in file order."""

    def __init__(self, extracts: Extracts):
        self.extracts = extracts

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "Ledger":
        return cls(Extracts.from_parquet(spark, folder))

    @cached_property
    def certificates(self) -> DataFrame:
        """One row per certificate number, with ``balance`` rounded to the cent and dates parsed (null if invalid)."""
        df = (
            self.extracts["certificates"]
            .filter(col("numcda").isNotNull())
            .select(
                "src_pos",
                "numcda",
                "anoinscricao",
                "idnaturezadivida",
                "codsituacaocda",
                "codfasecobranca",
                to_money(col("valsaldo")).alias("balance"),
                parse_day(col("datcadastramento")).alias("registered_on"),
                parse_day(col("datsituacao")).alias("status_on"),
            )
        )
        return keep_first(df, ["numcda"], ["src_pos"]).drop("src_pos")

    @property
    def outstanding(self) -> DataFrame:
        """The certificates with a positive balance, regardless of status."""
        return self.certificates.filter(col("balance") > 0)

    @property
    def in_collection(self) -> DataFrame:
        """The outstanding certificates that are in collection."""
        return self.with_status(self.outstanding).filter(
            col("status_name") == IN_COLLECTION
        )

    @cached_property
    def scores(self) -> DataFrame:
        """The first recovery ``score`` per certificate number, or null if it is outside [0, 1]."""
        score = col("probrecuperacao")
        deduplicated = keep_first(
            self.extracts["recovery_scores"], ["numcda"], ["src_pos"]
        )
        return deduplicated.select(
            "numcda", when(score.between(0, 1), score).alias("score")
        )

    @cached_property
    def persons(self) -> DataFrame:
        """One row per person id, with individuals taking precedence over companies."""
        df = dimensions.union_persons(self.extracts).filter(col("idpessoa").isNotNull())
        return dimensions.deduplicate_persons(df).drop("src_pos")

    @cached_property
    def links(self) -> DataFrame:
        """The distinct pairs of ``numcda`` and ``idpessoa``, whether or not the certificate exists."""
        pairs = self.extracts["debtor_links"].select("numcda", "idpessoa").dropna()
        return self.crowded_certificates.colocate(pairs).distinct()

    @property
    def busy_debtors(self) -> HotKeys:
        """Hot ``idpessoa`` keys: persons with too many debtor links for a single task."""
        return (
            self.extracts.hot_keys("debtor_links", "idpessoa")
            .without_null()
            .spread("numcda")
        )

    @property
    def crowded_certificates(self) -> HotKeys:
        """Hot ``numcda`` keys: certificates with too many debtor links for a single task."""
        return (
            self.extracts.hot_keys("debtor_links", "numcda")
            .without_null()
            .spread("idpessoa")
        )

    def with_debtors(self, certificates: DataFrame) -> DataFrame:
        """Return one row per certificate and debtor (``idpessoa``), dropping certificates without a debtor."""
        return salted_join(
            self.links, certificates, "numcda", left_hot=self.crowded_certificates
        )

    def with_score(self, certificates: DataFrame) -> DataFrame:
        """Add ``score``, which is null for certificates without a valid score."""
        return certificates.join(self.scores, "numcda", "left")

    def with_nature(self, df: DataFrame, known_only: bool = False) -> DataFrame:
        """Add the debt nature's ``name`` and ``category``.

        Rows with an unknown nature get a null name, or are dropped if ``known_only`` is set.
        """
        name = col("nomnaturezadivida")
        natures = self.extracts.code_list("debt_natures", "idnaturezadivida").select(
            "idnaturezadivida", name.alias("name"), tax_category(name).alias("category")
        )
        joined = null_safe_join(
            df, natures, "idnaturezadivida", "inner" if known_only else "left"
        )
        return joined.fillna(OTHER_CATEGORY, "category")

    def with_status(self, df: DataFrame) -> DataFrame:
        """Add ``status_name``, which is null for unknown status codes."""
        statuses = self.extracts.code_list("debt_statuses", "codsituacaocda")
        status_names = statuses.select(
            "codsituacaocda", col("nomsituacaocda").alias("status_name")
        )
        return null_safe_join(df, status_names, "codsituacaocda", "left")
