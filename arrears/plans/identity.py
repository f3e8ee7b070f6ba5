"""Entity resolution for taxpayers registered under more than one person id."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, when

from arrears.functions.text import normalised_name
from arrears.operators.components import spanning_edges, with_component_summary
from arrears.operators.frames import union_all
from arrears.operators.joins import salted_join
from arrears.operators.pairs import unordered_pairs, with_partners
from arrears.operators.similarity import one_edit_pairs
from arrears.operators.skew import find_hot_keys
from arrears.plans.ledger import Ledger
from arrears.sources.extracts import Extracts
from arrears.sources.scratch import materialize
from arrears.warehouse.dimensions import union_persons


def resolve_by_tax_number(extracts: Extracts) -> DataFrame:
    """Map each person id to the lowest id transitively connected to it by shared tax numbers.

    All rows of an id are used, not only the first. Only positive tax numbers of the same type (CPF or CNPJ) match.
    """
    persons = union_persons(extracts).filter(col("idpessoa").isNotNull())
    # Negate company tax numbers so they can't collide with those of individuals.
    tax_number = when(col("numcpf") > 0, col("numcpf")).when(
        col("numcnpj") > 0, -col("numcnpj")
    )
    match_keys = persons.select("idpessoa", tax_number.alias("number")).dropna()
    edges = spanning_edges(match_keys, "number", "idpessoa")
    component_aggs = [
        F.min("idpessoa").alias("master_id"),
        count("*").alias("id_count"),
    ]
    return with_component_summary(
        persons.select("idpessoa").distinct(), "idpessoa", edges, component_aggs
    )


@dataclass(frozen=True)
class NameIndex:
    """An index of persons by normalised name.

    ``bearers`` has one row per named person, with the normalised ``text``, ``name_id`` and frequency (``namesakes``).
    ``typos`` has the pairs of name ids (``a``, ``b``) at edit distance 1.
    """

    bearers: DataFrame
    typos: DataFrame

    @classmethod
    def of(cls, persons: DataFrame) -> "NameIndex":
        named = materialize(
            persons.withColumn("text", normalised_name(col("descnome")))
        ).filter(col("text") != "")
        names = materialize(
            named.groupBy("text").agg(
                F.min("idpessoa").alias("id"), count("*").alias("namesakes")
            )
        )
        hot_keys = find_hot_keys(named, "text").spread("idpessoa")
        indexed_persons = salted_join(
            named, names.withColumnRenamed("id", "name_id"), "text", left_hot=hot_keys
        )
        return cls(
            materialize(indexed_persons),
            materialize(one_edit_pairs(names.select("id", "text"))),
        )

    def bearers_of(self, names: DataFrame) -> DataFrame:
        """Join ``names`` to the indexed persons on ``name_id``, repeating each row per person with that name."""
        hot_keys = find_hot_keys(self.bearers, "name_id").spread("idpessoa")
        return salted_join(self.bearers, names, "name_id", left_hot=hot_keys)


def find_similar_names(ledger: Ledger) -> DataFrame:
    """Return all pairs of persons whose names are within edit distance 1, ignoring case, accents and spacing."""
    index = NameIndex.of(ledger.persons.select("idpessoa", "descnome"))
    exact_matches = index.bearers.filter(col("namesakes") > 1).select(
        "idpessoa", "name_id"
    )
    fuzzy_matches = index.bearers_of(
        index.typos.withColumnRenamed("a", "name_id")
    ).select("idpessoa", "b")
    by_distance = [
        unordered_pairs(exact_matches, "name_id", "idpessoa"),
        with_partners(
            materialize(fuzzy_matches.toDF("idpessoa", "name_id")),
            index.bearers,
            "name_id",
            "idpessoa",
        ),
    ]
    return union_all(
        pairs.withColumn("edit_distance", lit(edits))
        for edits, pairs in enumerate(by_distance)
    ).select(
        least("idpessoa", "partner").alias("person_a"),
        greatest("idpessoa", "partner").alias("person_b"),
        "edit_distance",
    )
