"""Schemas and constraints for the five warehouse tables.

Table and column names are in Portuguese, matching the users' terminology. The ``_sk`` suffix marks a surrogate key
and ``_nk`` the corresponding natural key.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from arrears.operators.frames import conform

PERSON_NAME_LENGTH = 255
CODE_NAME_LENGTH = 100


@dataclass(frozen=True)
class Table:
    name: str
    columns: str
    primary_key: str
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    foreign_keys: Mapping[str, "Table"] = field(default_factory=dict)
    looked_up_by: str | None = None

    @property
    def natural_key(self) -> str:
        """The key column whose values are stable across builds."""
        return self.looked_up_by or (*self.unique, self.primary_key)[0]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, order and cast columns to match this table's schema."""
        return conform(df, self.columns)


DEBTOR = Table(
    "dim_devedor",
    "id_devedor_sk bigint, id_pessoa_nk bigint, nome string, documento string, tipo_pessoa string",
    primary_key="id_devedor_sk",
    unique=("id_pessoa_nk",),
    max_lengths={"nome": PERSON_NAME_LENGTH, "documento": 20, "tipo_pessoa": 2},
)

NATURE = Table(
    "dim_divida_natureza",
    "id_natureza_sk int, id_natureza_nk bigint, nome_natureza string",
    primary_key="id_natureza_sk",
    unique=("id_natureza_nk",),
    max_lengths={"nome_natureza": CODE_NAME_LENGTH},
)

STATUS = Table(
    "dim_cda_situacao",
    "id_situacao_sk int, cod_situacao_nk bigint, nome_situacao string",
    primary_key="id_situacao_sk",
    unique=("cod_situacao_nk",),
    max_lengths={"nome_situacao": CODE_NAME_LENGTH},
)

CALENDAR = Table(
    "dim_tempo",
    "id_tempo_sk int, data_completa date, ano int, trimestre int, mes int, dia_da_semana string",
    primary_key="id_tempo_sk",
    required=("ano", "trimestre", "mes", "dia_da_semana"),
    max_lengths={"dia_da_semana": 20},
)

FACT_FIELDS = (
    "num_cda_nk bigint, id_devedor_sk bigint, id_natureza_sk int, id_situacao_sk int, id_tempo_cadastro_sk int, "
    "ano_inscricao int, valor_saldo decimal(18,2), prob_recuperacao double, cod_fase_cobranca int, "
    "flag_saldo_negativo boolean"
)

FACT = Table(
    "fact_divida_ativa",
    f"id_divida_ativa bigint, {FACT_FIELDS}",
    primary_key="id_divida_ativa",
    required=("num_cda_nk", "ano_inscricao"),
    foreign_keys={
        "id_devedor_sk": DEBTOR,
        "id_natureza_sk": NATURE,
        "id_situacao_sk": STATUS,
        "id_tempo_cadastro_sk": CALENDAR,
    },
    looked_up_by="num_cda_nk",
)

DIMENSIONS = (DEBTOR, NATURE, STATUS, CALENDAR)

# In load order: each table comes after the tables it references.
TABLES = (*DIMENSIONS, FACT)


@dataclass(frozen=True)
class StarSchema:
    """The DataFrames for all five tables."""

    debtor: DataFrame
    nature: DataFrame
    status: DataFrame
    calendar: DataFrame
    fact: DataFrame

    def __iter__(self) -> Iterator[tuple[Table, DataFrame]]:
        """Iterate over (table, DataFrame) pairs in load order."""
        return zip(
            TABLES, (self.debtor, self.nature, self.status, self.calendar, self.fact)
        )

    def rows_of(self, target_table: Table) -> DataFrame:
        return next(df for table, df in self if table is target_table)

    def dimensions(self) -> list[tuple[Table, DataFrame]]:
        return [(table, df) for table, df in self if table is not FACT]
