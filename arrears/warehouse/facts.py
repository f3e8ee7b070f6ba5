"""Build the debt fact table.

The grain is one row per combination of certificate row, score and debtor link, and each row carries the full
balance. A certificate with two scores and three debtors therefore produces six facts.
"""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from arrears.functions.dates import day_key, parse_day
from arrears.functions.numbers import nan_to_null, overflows_money, to_money
from arrears.operators.joins import (
    KeyFilter,
    broadcast_if_small,
    null_safe_join,
    salted_join,
    shuffle_if_large,
    bloom_prefilter,
)
from arrears.operators.ranking import number_rows
from arrears.operators.skew import HotKeys, find_hot_keys, find_hot_products
from arrears.session import map_concurrently, run_concurrently
from arrears.sources.extracts import Extracts
from arrears.sources.scratch import COMPACT_PARQUET_OPTIONS, materialize
from arrears.warehouse import dimensions
from arrears.warehouse.schema import StarSchema

# Facts are ordered by their positions in the certificate, score and link files.
FACT_ORDER = ("src_pos", "score_pos", "link_pos")


@dataclass(frozen=True)
class DimensionKeys:
    """Surrogate key lookups for persons, natures and statuses. Each needs only its dimension's key columns."""

    debtor: DataFrame
    nature: DataFrame
    status: DataFrame

    @classmethod
    def assign(cls, extracts: Extracts) -> "DimensionKeys":
        keys = run_concurrently(
            extracts.spark,
            lambda: dimensions.assign_debtor_keys(
                dimensions.get_linked_persons(extracts["debtor_links"])
            ),
            lambda: materialize(dimensions.build_nature_dimension(extracts)),
            lambda: materialize(dimensions.build_status_dimension(extracts)),
        )
        return cls(*keys)


def fact_rejection_reason() -> Column:
    """Return the reason a certificate row is rejected from the fact table, or null if it is valid."""
    return (
        when(col("numcda").isNull(), "no_number")
        .when(col("anoinscricao").isNull(), "no_year")
        .when(overflows_money(col("valsaldo")), "bad_balance")
    )


@dataclass(frozen=True)
class Attachments:
    """The scores and debtor links to join to certificate rows, with the hot keys for salting all three inputs."""

    scores: DataFrame
    links: DataFrame
    hot_in_rows: HotKeys
    hot_in_scores: HotKeys
    hot_in_links: HotKeys

    @classmethod
    def of(
        cls, extracts: Extracts, certificates: DataFrame, only: KeyFilter | None = None
    ) -> "Attachments":
        """Load the scores and links for materialized ``certificates``.

        ``only`` prefilters them by certificate number, so a small batch needs just one scan.
        """
        scores, links = extracts["recovery_scores"], extracts["debtor_links"]
        if only:
            scores, links = map_concurrently(
                extracts.spark, materialize, map(only.narrow, (scores, links))
            )
        hot_keys, (scores, links) = run_concurrently(
            extracts.spark,
            lambda: find_hot_products(certificates, [scores, links], "numcda"),
            lambda: (
                (scores, links)
                if only
                else bloom_prefilter([scores, links], certificates, "numcda")
            ),
        )
        score = nan_to_null(col("probrecuperacao")).alias("prob_recuperacao")
        return cls(
            scores.select("numcda", col("src_pos").alias("score_pos"), score),
            links.withColumnRenamed("src_pos", "link_pos"),
            *hot_keys,
        )

    def pair(self, certificates: DataFrame) -> DataFrame:
        """Left join certificates to scores and links, giving one row per combination and nulls where unmatched."""
        left_join = partial(salted_join, on="numcda", how="left", fans_out=True)
        left_hot = self.hot_in_rows.spread("src_pos")
        right_hot = self.hot_in_scores.spread("score_pos")
        scored = left_join(
            certificates, self.scores, left_hot=left_hot, right_hot=right_hot
        )
        left_hot = (left_hot * right_hot).spread("src_pos", "score_pos")
        return left_join(
            scored,
            self.links,
            left_hot=left_hot,
            right_hot=self.hot_in_links.spread("link_pos"),
        )


def build_facts(
    certificates: DataFrame,
    extracts: Extracts,
    keys: DimensionKeys,
    only: KeyFilter | None = None,
) -> DataFrame:
    """Build facts from materialized certificates, with :data:`FACT_ORDER` and ``balance_overflows`` but no ids.

    Facts with an unknown code are kept with a null key. A null code matches the dimension's null member, so a
    certificate without links maps to the null debtor if any link has a null person id.
    """
    debtors = keys.debtor.select(col("id_pessoa_nk").alias("idpessoa"), "id_devedor_sk")

    def prepare_attachments() -> Attachments:
        """Load scores and links, joining debtor keys to the narrow links to avoid shuffling wide facts by person."""
        if only:
            inputs = Attachments.of(extracts, certificates, only)
            persons = KeyFilter(inputs.links, "idpessoa").narrow(debtors)
            hot_keys = find_hot_keys(inputs.links, "idpessoa")
        else:
            inputs, hot_keys, persons = run_concurrently(
                extracts.spark,
                lambda: Attachments.of(extracts, certificates),
                lambda: extracts.hot_keys("debtor_links", "idpessoa"),
                lambda: shuffle_if_large(debtors, debtors),
            )
        links = salted_join(
            inputs.links,
            persons,
            "idpessoa",
            "left",
            left_hot=hot_keys.spread("link_pos"),
            null_safe=True,
        )
        if not only:
            inputs = replace(
                inputs,
                scores=shuffle_if_large(inputs.scores, extracts["recovery_scores"]),
            )
            links = shuffle_if_large(links, extracts["debtor_links"])
        return replace(inputs, links=links.drop("idpessoa"))

    attachments, null_debtor, natures, statuses = run_concurrently(
        extracts.spark,
        prepare_attachments,
        lambda: debtors.filter(col("idpessoa").isNull())
        .orderBy("id_devedor_sk")
        .first(),
        lambda: broadcast_if_small(
            keys.nature.select("id_natureza_nk", "id_natureza_sk")
        ),
        lambda: broadcast_if_small(
            keys.status.select("cod_situacao_nk", "id_situacao_sk")
        ),
    )
    df = null_safe_join(
        _select_fact_columns(certificates), natures, "id_natureza_nk", "left"
    ).drop("id_natureza_nk")
    df = null_safe_join(df, statuses, "cod_situacao_nk", "left").drop("cod_situacao_nk")
    facts = attachments.pair(df)
    unlinked_key = null_debtor.id_devedor_sk if null_debtor else None
    debtor_key = when(col("link_pos").isNull(), unlinked_key).otherwise(
        col("id_devedor_sk")
    )
    return facts.withColumn("id_devedor_sk", debtor_key).withColumnRenamed(
        "numcda", "num_cda_nk"
    )


def _select_fact_columns(certificates: DataFrame) -> DataFrame:
    balance = col("valsaldo")
    return certificates.withColumn(
        "registered_on", parse_day(col("datcadastramento"))
    ).select(
        "src_pos",
        "numcda",
        col("idnaturezadivida").alias("id_natureza_nk"),
        col("codsituacaocda").alias("cod_situacao_nk"),
        day_key(col("registered_on")).alias("id_tempo_cadastro_sk"),
        col("anoinscricao").alias("ano_inscricao"),
        to_money(balance).alias("valor_saldo"),
        col("codfasecobranca").alias("cod_fase_cobranca"),
        # The flag uses the unrounded balance, so -0.004 is stored as 0.00 and still flagged.
        coalesce(balance < 0, lit(False)).alias("flag_saldo_negativo"),
        overflows_money(balance).alias("balance_overflows"),
    )


def assign_fact_ids(facts: DataFrame, after: int = 0) -> DataFrame:
    """Assign consecutive ids in source file order and drop the position columns."""
    return number_rows(facts, FACT_ORDER, "id_divida_ativa", after, drop=FACT_ORDER)


def build_fact_table(extracts: Extracts, keys: DimensionKeys) -> DataFrame:
    """Build facts with ids for all certificates, retaining ``balance_overflows`` for validation."""
    return assign_fact_ids(build_facts(extracts["certificates"], extracts, keys))


def build_star(extracts: Extracts) -> StarSchema:
    """Build all five tables concurrently and materialize them in scratch space, without validation."""
    keys = DimensionKeys.assign(extracts)
    dates = dimensions.get_certificate_dates(extracts["certificates"])
    debtor, calendar, fact = run_concurrently(
        extracts.spark,
        lambda: materialize(
            dimensions.build_debtor_dimension(extracts, keys.debtor),
            COMPACT_PARQUET_OPTIONS,
        ),
        lambda: materialize(dimensions.build_calendar_dimension(dates)),
        lambda: build_fact_table(extracts, keys),
    )
    return StarSchema(debtor, keys.nature, keys.status, calendar, fact)
