"""Build the four dimensions. Extracts are deduplicated by key, keeping the first row in file order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    explode,
    lit,
    month,
    quarter,
    row_number,
    year,
)

from arrears.functions.dates import (
    UNKNOWN_DAY_KEY,
    day_key,
    date_range,
    parse_day,
    weekday_name,
)
from arrears.functions.labels import debtor_name, document_text, person_type
from arrears.operators.frames import union_all
from arrears.operators.joins import (
    KeyFilter,
    fits_broadcast,
    null_safe_join,
    salted_join,
)
from arrears.operators.ranking import keep_first, number_rows
from arrears.operators.skew import HotKeys
from arrears.sources.extracts import Extracts
from arrears.sources.scratch import materialize

UNKNOWN_WEEKDAY = "Desconhecido"


def union_persons(extracts: Extracts) -> DataFrame:
    """Union the individual and company extracts, adding an ``is_company`` flag."""
    return union_all(
        [
            extracts["individuals"].withColumn("is_company", lit(False)),
            extracts["companies"].withColumn("is_company", lit(True)),
        ]
    )


def deduplicate_persons(persons: DataFrame) -> DataFrame:
    """Keep the first :func:`union_persons` row per id, preferring individuals over companies."""
    return keep_first(persons, ["idpessoa"], ["is_company", "src_pos"])


def enrich_debtors(
    debtors: DataFrame,
    persons: DataFrame,
    hot_keys: HotKeys | None = None,
    null_safe: bool = True,
) -> DataFrame:
    """Look up ``nome``, ``documento`` and ``tipo_pessoa`` by ``id_pessoa_nk``, salting the join for ``hot_keys``."""
    attributes = persons.select(
        col("idpessoa").alias("id_pessoa_nk"), "descnome", "numcpf", "numcnpj"
    )
    return salted_join(
        debtors,
        attributes,
        "id_pessoa_nk",
        "left",
        left_hot=hot_keys,
        null_safe=null_safe,
    ).select(
        *debtors.columns,
        debtor_name(col("descnome")).alias("nome"),
        document_text(col("numcpf"), col("numcnpj")).alias("documento"),
        person_type(col("numcpf")).alias("tipo_pessoa"),
    )


def get_linked_persons(links: DataFrame) -> DataFrame:
    """Return each distinct linked person id, including null, as ``id_pessoa_nk`` with its first link's position."""
    return links.groupBy(col("idpessoa").alias("id_pessoa_nk")).agg(
        F.min("src_pos").alias("first_link")
    )


def assign_debtor_keys(persons: DataFrame, after: int = 0) -> DataFrame:
    """Assign consecutive surrogate keys to :func:`get_linked_persons` rows in order of first appearance."""
    numbered = number_rows(
        persons, ["first_link"], "id_devedor_sk", after, drop=["first_link"]
    )
    return numbered.select("id_devedor_sk", "id_pessoa_nk")


def build_debtor_dimension(
    extracts: Extracts, keys: DataFrame | None = None
) -> DataFrame:
    """Build one row per linked person. Pass ``keys`` to reuse the facts' keys from :func:`assign_debtor_keys`."""
    if keys is None:
        keys = assign_debtor_keys(get_linked_persons(extracts["debtor_links"]))
    persons = deduplicate_persons(union_persons(extracts))
    has_id = col("id_pessoa_nk").isNotNull()
    # A null-safe join can't reuse the deduplication shuffle, so the null person id is joined separately.
    non_null_debtors = enrich_debtors(keys.filter(has_id), persons, null_safe=False)
    return non_null_debtors.union(
        enrich_debtors(keys.filter(~has_id), persons.filter(col("idpessoa").isNull()))
    )


def build_new_debtor_rows(
    links: DataFrame, stored: DataFrame, persons: DataFrame
) -> DataFrame | None:
    """Return rows for linked persons not in ``stored``, continuing its key sequence, or None if there are none."""
    linked = materialize(get_linked_persons(links))
    existing = KeyFilter(linked, "id_pessoa_nk").narrow(stored)
    new_persons = materialize(
        null_safe_join(
            linked, existing.select("id_pessoa_nk"), "id_pessoa_nk", "left_anti"
        )
    )
    if new_persons.isEmpty():
        return None
    max_key = stored.agg(F.max("id_devedor_sk")).first()[0] or 0
    key_filter = KeyFilter(
        new_persons.withColumnRenamed("id_pessoa_nk", "idpessoa"), "idpessoa"
    )
    return enrich_debtors(
        assign_debtor_keys(new_persons, after=max_key),
        deduplicate_persons(key_filter.narrow(persons)),
    )


def _build_code_dimension(codes: DataFrame, code_col: str, name_col: str) -> DataFrame:
    """Deduplicate codes and assign keys. Inputs small enough to broadcast use a single task to avoid a shuffle."""
    codes = codes.select("src_pos", code_col, name_col)
    if fits_broadcast(codes):
        deduplicated = keep_first(codes.coalesce(1), [code_col], ["src_pos"])
        numbered = deduplicated.withColumn(
            "key", row_number().over(Window.orderBy("src_pos"))
        )
    else:
        numbered = number_rows(
            keep_first(codes, [code_col], ["src_pos"]), ["src_pos"], "key"
        )
    return numbered.select(col("key").cast("int"), code_col, name_col)


def build_nature_dimension(extracts: Extracts) -> DataFrame:
    """Build one row per nature id, with keys in file order. Ids that share a name are not merged."""
    df = _build_code_dimension(
        extracts["debt_natures"], "idnaturezadivida", "nomnaturezadivida"
    )
    return df.toDF("id_natureza_sk", "id_natureza_nk", "nome_natureza")


def build_status_dimension(extracts: Extracts) -> DataFrame:
    """Build one row per status code, with keys in file order. Codes that share a name are not merged."""
    df = _build_code_dimension(
        extracts["debt_statuses"], "codsituacaocda", "nomsituacaocda"
    )
    return df.toDF("id_situacao_sk", "cod_situacao_nk", "nome_situacao")


def get_certificate_dates(certificates: DataFrame) -> DataFrame:
    """Return the certificates' status and registration dates in a single ``data_completa`` column."""
    dates = array(parse_day(col("datsituacao")), parse_day(col("datcadastramento")))
    return certificates.select(explode(dates).alias("data_completa"))


def build_calendar_dimension(dates: DataFrame) -> DataFrame:
    """Build one row per day from the earliest to the latest ``data_completa``, plus an unknown-date member."""
    date_col = col("data_completa")
    unknown = lit(UNKNOWN_DAY_KEY)
    all_dates = coalesce(date_range(col("first"), col("last")), array())
    bounds = dates.agg(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    date_spine = bounds.select(
        explode(array_append(all_dates, lit(None).cast("date"))).alias("data_completa")
    )
    return date_spine.select(
        day_key(date_col).alias("id_tempo_sk"),
        date_col,
        coalesce(year(date_col), unknown).alias("ano"),
        coalesce(quarter(date_col), unknown).alias("trimestre"),
        coalesce(month(date_col), unknown).alias("mes"),
        coalesce(weekday_name(date_col), lit(UNKNOWN_WEEKDAY)).alias("dia_da_semana"),
    )
