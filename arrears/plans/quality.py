"""Pre-load data quality checks on the extracts: nulls, duplicate keys, referential integrity and oversized values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    min_by,
    struct,
    when,
)

from arrears.functions.dates import parse_day
from arrears.functions.numbers import overflows_money
from arrears.operators.frames import partitions_for, sum_or_zero, union_all
from arrears.operators.integrity import dangling_values
from arrears.session import map_concurrently
from arrears.sources.extracts import Extracts
from arrears.warehouse.dimensions import union_persons
from arrears.warehouse.schema import CODE_NAME_LENGTH, PERSON_NAME_LENGTH

REQUIRED_COLUMNS = {
    "certificates": ("numcda", "anoinscricao"),
    "certificate_updates": ("numcda", "anoinscricao"),
    "recovery_scores": ("numcda",),
    "debtor_links": ("numcda", "idpessoa"),
    "individuals": ("idpessoa",),
    "companies": ("idpessoa",),
    "debt_natures": ("idnaturezadivida",),
    "debt_statuses": ("codsituacaocda",),
}

NATURAL_KEYS = {
    "certificates": "numcda",
    "recovery_scores": "numcda",
    "individuals": "idpessoa",
    "companies": "idpessoa",
    "debt_natures": "idnaturezadivida",
    "debt_statuses": "codsituacaocda",
}

# Maps each foreign key (table, column) to its parent tables, where the referenced column has the same name.
FOREIGN_KEYS = {
    ("certificates", "idnaturezadivida"): ("debt_natures",),
    ("certificates", "codsituacaocda"): ("debt_statuses",),
    ("recovery_scores", "numcda"): ("certificates",),
    ("debtor_links", "numcda"): ("certificates",),
    ("debtor_links", "idpessoa"): ("individuals", "companies"),
}

TEXT_LIMITS = {
    ("individuals", "descnome"): PERSON_NAME_LENGTH,
    ("companies", "descnome"): PERSON_NAME_LENGTH,
    ("debt_natures", "nomnaturezadivida"): CODE_NAME_LENGTH,
    ("debt_statuses", "nomsituacaocda"): CODE_NAME_LENGTH,
}

CERTIFICATE_TABLES = ("certificates", "certificate_updates")
DATE_COLUMNS = ("datsituacao", "datcadastramento")


def _label_columns(table: str, column: str) -> list[Column]:
    return [lit(table).alias("table_name"), lit(column).alias("column_name")]


def _aggregate_profiles(df: DataFrame, profiles: list[Column]) -> DataFrame:
    """Evaluate several structs of aggregates in one scan, and return each as a row."""
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def count_missing_values(extracts: Extracts) -> DataFrame:
    """Return the row count, null count and position of the first null for each required column."""

    def profile_column(table: str, column: str) -> Column:
        is_null = col(column).isNull()
        return struct(
            *_label_columns(table, column),
            count("*").alias("row_count"),
            count_if(is_null).alias("null_count"),
            F.min(when(is_null, col("src_pos"))).alias("first_src_pos"),
        )

    return union_all(
        _aggregate_profiles(
            extracts[table], [profile_column(table, column) for column in columns]
        )
        for table, columns in REQUIRED_COLUMNS.items()
    )


def find_duplicate_keys(extracts: Extracts) -> DataFrame:
    """Find duplicate natural keys. ``variants`` is 1 for harmless exact duplicates and higher for conflicting rows.

    The partition count scales with the input to keep task size bounded. Hot keys are pre-aggregated by salt first,
    and the partial results are then repartitioned by row hash.
    """

    def find_duplicates(table: str) -> DataFrame:
        key = NATURAL_KEYS[table]
        columns = extracts[table].drop("src_pos").columns
        hot_keys = extracts.hot_keys(table, key).without_null()
        num_partitions = partitions_for(extracts[table])
        df = extracts[table].filter(col(key).isNotNull()).withColumn("copies", lit(1))

        def deduplicate(part: DataFrame, **salts: Column) -> DataFrame:
            variants = (
                part.withColumns(salts)
                .repartition(num_partitions, key, *salts)
                .groupBy(*columns, *salts)
            )
            return variants.agg(
                F.sum("copies").alias("copies"), F.min("src_pos").alias("src_pos")
            )

        parts = [deduplicate(df.filter(~hot_keys.matches()))]
        if hot_keys:
            parts.append(
                deduplicate(
                    deduplicate(
                        df.filter(hot_keys.matches()), slice=hot_keys.own_slice()
                    ),
                    slice=F.hash(*columns),
                )
            )
        aggs = [
            F.sum("copies").alias("row_count"),
            count("*").alias("variants"),
            F.min("src_pos").alias("first_src_pos"),
        ]
        key_stats = union_all(
            part.groupBy(col(key).alias("key_value")).agg(*aggs) for part in parts
        )
        return key_stats.filter(col("row_count") > 1).select(
            lit(table).alias("table_name"), "*"
        )

    return union_all(map_concurrently(extracts.spark, find_duplicates, NATURAL_KEYS))


def find_unmatched_keys(extracts: Extracts) -> DataFrame:
    """Find foreign key values with no matching nature, status, certificate or person, with a row count for each."""

    def find_orphans(foreign_key: tuple[str, str]) -> DataFrame:
        table, column = foreign_key
        parent_keys = union_all(
            extracts[parent].select(column) for parent in FOREIGN_KEYS[foreign_key]
        )
        orphans = dangling_values(extracts[table], column, parent_keys, column)
        return orphans.select(
            *_label_columns(table, column),
            col("value").alias("missing_value"),
            "row_count",
        )

    return union_all(map_concurrently(extracts.spark, find_orphans, FOREIGN_KEYS))


def find_oversized_values(extracts: Extracts) -> DataFrame:
    """Find names and amounts that don't fit their warehouse column. Lengths are in characters, not bytes."""
    oversized_names = [
        extracts[table]
        .filter(length(column) > limit)
        .select(
            *_label_columns(table, column),
            "src_pos",
            length(column).alias("text_length"),
        )
        for (table, column), limit in TEXT_LIMITS.items()
    ]
    oversized_amounts = [
        extracts[table]
        .filter(overflows_money(col("valsaldo")))
        .select(
            *_label_columns(table, "valsaldo"),
            "src_pos",
            col("valsaldo").alias("amount"),
        )
        for table in CERTIFICATE_TABLES
    ]
    return union_all([*oversized_names, *oversized_amounts]).distinct()


def audit_dates(extracts: Extracts) -> DataFrame:
    """Return the null, valid and invalid counts and the range of valid dates for each date column."""

    def profile_column(table: str, column: str) -> Column:
        parsed_column = f"{column}_day"
        return struct(
            *_label_columns(table, column),
            count_if(col(column).isNull()).alias("null_count"),
            count(parsed_column).alias("valid_count"),
            (count(column) - count(parsed_column)).alias("invalid_count"),
            F.min(parsed_column).alias("first_day"),
            F.max(parsed_column).alias("last_day"),
        )

    dates = {f"{column}_day": parse_day(col(column)) for column in DATE_COLUMNS}
    return union_all(
        _aggregate_profiles(
            extracts[table].withColumns(dates),
            [profile_column(table, column) for column in DATE_COLUMNS],
        )
        for table in CERTIFICATE_TABLES
    )


def audit_persons(extracts: Extracts) -> DataFrame:
    """Count persons by source table and by whether they have debtor links, a name and a tax number."""
    person_records = union_persons(extracts).select(
        "idpessoa",
        "is_company",
        "src_pos",
        col("descnome").isNotNull().alias("has_name"),
        coalesce("numcpf", "numcnpj").isNotNull().alias("has_document"),
    )
    individual_pos = when(~col("is_company"), col("src_pos"))
    company_pos = when(col("is_company"), col("src_pos"))
    is_individual = count(individual_pos) > 0
    is_company = count(company_pos) > 0
    listed_in = (
        when(is_individual & is_company, "both")
        .when(is_individual, "individuals")
        .when(is_company, "companies")
    ).otherwise("neither")

    def get_first_flag(flag: str) -> Column:
        return coalesce(
            min_by(flag, individual_pos), min_by(flag, company_pos), lit(False)
        ).alias(flag)

    persons = (
        union_all([person_records, extracts["debtor_links"].select("idpessoa")])
        .filter(col("idpessoa").isNotNull())
        .groupBy("idpessoa")
        .agg(
            listed_in.alias("listed_in"),
            get_first_flag("has_name"),
            get_first_flag("has_document"),
            count_if(col("is_company").isNull()).alias("links"),
        )
    )
    return persons.groupBy(
        "listed_in", (col("links") > 0).alias("linked"), "has_name", "has_document"
    ).agg(count("*").alias("person_count"), sum_or_zero("links").alias("link_rows"))
