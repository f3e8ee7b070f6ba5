"""Denormalize the star schema into one wide table that analysts can query without joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from arrears.functions.labels import tax_category
from arrears.operators.joins import broadcast_if_small, salted_join
from arrears.operators.skew import find_hot_keys
from arrears.warehouse.schema import StarSchema

WIDE_COLUMNS = (
    "id_divida_ativa",
    "num_cda_nk",
    "ano_inscricao",
    "valor_saldo",
    "prob_recuperacao",
    "nome",
    "documento",
    "tipo_pessoa",
    "nome_natureza",
    "nome_situacao",
    "data_cadastro",
    "category",
)


def flatten(star: StarSchema, columns: Sequence[str] = WIDE_COLUMNS) -> DataFrame:
    """Left join the facts to their dimensions. A null foreign key yields null attributes."""
    natures = broadcast_if_small(star.nature).withColumn(
        "category", tax_category(col("nome_natureza"))
    )
    dates = star.calendar.select(
        col("id_tempo_sk").alias("id_tempo_cadastro_sk"),
        col("data_completa").alias("data_cadastro"),
    )
    hot_debtor_keys = find_hot_keys(star.fact, "id_devedor_sk").spread(
        "id_divida_ativa"
    )
    return (
        salted_join(
            star.fact, star.debtor, "id_devedor_sk", "left", left_hot=hot_debtor_keys
        )
        .join(natures, "id_natureza_sk", "left")
        .join(broadcast_if_small(star.status), "id_situacao_sk", "left")
        # Safe to broadcast: the valid date range limits the calendar to about 214,000 rows.
        .join(broadcast(dates), "id_tempo_cadastro_sk", "left")
        .select(*columns)
    )
