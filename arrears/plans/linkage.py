"""Record linkage for persons without a tax number.

Two persons of the same type (individual or company) match when their names are within edit distance 1 and the match is
unlikely to be coincidental: either the name is distinctive, or they also share a significant co-debtor. A co-debtor is
scored by the number of name matches expected by chance among their edges to persons with other names. A co-debtor with
no such edges is conclusive at any population size, while a high-degree one, such as a large landlord, provides no
evidence. Matches are transitive.

Records are never compared pairwise. Each piece of evidence becomes a match key (``clue``), and all persons sharing a
key are connected, so the cost stays linear even when one name covers a large share of the population.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    lit,
    min_by,
    product,
    split,
    struct,
    when,
)

from arrears.operators.components import spanning_edges, with_component_summary
from arrears.operators.frames import union_all
from arrears.operators.joins import lookup_join, salted_join
from arrears.operators.pairs import with_partners
from arrears.operators.skew import find_hot_keys
from arrears.plans.identity import NameIndex
from arrears.plans.ledger import Ledger
from arrears.sources.scratch import materialize

# Lower bound on a name's frequency among a person's co-debtors, since names cluster in families and neighbourhoods.
_MIN_LOCAL_SHARE = 1e-4


def link_undocumented(ledger: Ledger, collision_threshold: float = 0.01) -> DataFrame:
    """Link each person without a positive tax number to their taxpayer's master record.

    A match key is accepted when fewer than ``collision_threshold`` other persons are expected to share it by chance.

    ``master_id`` and ``id_count`` are the minimum and the count of the taxpayer's ids without a tax number, and
    ``master_name`` is the name of ``master_id``. ``master_document`` is the tax number of the matching documented
    persons, if they all agree; documented persons never cause two clusters to merge. ``evidence`` is ``co-debtor``,
    ``name``, or null for an unmatched person.
    """
    tax_number = coalesce("numcpf", "numcnpj")
    document = when(tax_number > 0, tax_number).alias("document")
    persons = materialize(
        ledger.persons.select("idpessoa", "is_company", "descnome", document)
    )
    match_keys = _filter_shared_keys(
        materialize(_build_match_evidence(ledger, persons, collision_threshold)), "clue"
    )
    matched = materialize(match_keys.filter(col("document").isNull()))

    match_summary = matched.groupBy("idpessoa").agg(
        F.min("evidence").alias("evidence"),
        F.min("lowest_document").alias("lowest_document"),
        F.max("highest_document").alias("highest_document"),
    )
    undocumented = persons.filter(col("document").isNull()).join(
        match_summary, "idpessoa", "left"
    )
    unique_document = when(
        F.min("lowest_document") == F.max("highest_document"), F.min("lowest_document")
    )
    master_aggs = [
        F.min("idpessoa").alias("master_id"),
        count("*").alias("id_count"),
        min_by("descnome", "idpessoa").alias("master_name"),
        unique_document.cast("string").alias("master_document"),
    ]
    edges = spanning_edges(matched, "clue", "idpessoa")
    return with_component_summary(undocumented, "idpessoa", edges, master_aggs).select(
        "idpessoa",
        "master_id",
        "id_count",
        "master_name",
        "master_document",
        "is_company",
        "evidence",
    )


def _build_match_evidence(
    ledger: Ledger, persons: DataFrame, threshold: float
) -> DataFrame:
    """Build each person's match keys from a distinctive name block, or from a block combined with a co-debtor."""
    index = NameIndex.of(persons)
    population = max(persons.count(), 1)
    # A block covers a single name, or two names at edit distance 1.
    exact = index.bearers.filter(col("namesakes") > 1).withColumns(
        {"a": col("name_id"), "b": col("name_id")}
    )
    fuzzy = index.bearers_of(
        index.typos.withColumn("name_id", explode(array("a", "b")))
    )
    blocking_key = concat_ws("/", "is_company", "a", "b").alias("block")
    block_members = materialize(
        union_all([exact, fuzzy]).select("idpessoa", "document", "text", blocking_key)
    )
    name_probabilities = _estimate_name_probabilities(
        block_members, index.bearers, population
    )
    candidates = materialize(
        _filter_shared_keys(block_members, "block").join(name_probabilities, "idpessoa")
    )

    # A name associated with two different tax numbers cannot be distinctive.
    documents_agree = col("lowest_document").eqNullSafe(col("highest_document"))
    is_distinctive = documents_agree & (col("name_chance") * population < threshold)
    by_name = candidates.filter(is_distinctive).select(
        "idpessoa", "document", "block", lit("name")
    )
    local_share = greatest(col("holders") / population, lit(_MIN_LOCAL_SHARE)).alias(
        "local_share"
    )
    ambiguous = candidates.filter(~is_distinctive).select(
        "idpessoa", "document", "block", local_share
    )
    by_codebtor = _build_codebtor_evidence(ledger, ambiguous, threshold).withColumn(
        "evidence", lit("co-debtor")
    )
    return (
        by_name.union(by_codebtor)
        .toDF("idpessoa", "document", "clue", "evidence")
        .distinct()
    )


def _filter_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key is shared by several persons, at least one of them undocumented.

    Adds each key's row count (``holders``) and its minimum and maximum document. ``df`` should be materialized.
    """
    key_stats = df.groupBy(key).agg(
        count("*").alias("holders"),
        count("document").alias("documented"),
        F.min("document").alias("lowest_document"),
        F.max("document").alias("highest_document"),
    )
    shared_keys = key_stats.filter("holders > 1 AND documented < holders")
    return salted_join(
        df, shared_keys, key, left_hot=find_hot_keys(df, key).spread("idpessoa")
    )


def _estimate_name_probabilities(
    persons: DataFrame, corpus: DataFrame, population: int
) -> DataFrame:
    """Estimate ``name_chance`` per person: the probability that a name has all their tokens, assuming independence."""
    token = explode(array_distinct(split("text", " "))).alias("word")
    frequencies = materialize(
        corpus.select(token)
        .groupBy("word")
        .agg((count("*") / population).alias("share"))
    )
    tokens = lookup_join(
        persons.select("idpessoa", token).distinct(),
        frequencies,
        "word",
        spread_by="idpessoa",
    )
    return tokens.groupBy("idpessoa").agg(product("share").alias("name_chance"))


def _build_codebtor_evidence(
    ledger: Ledger, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Return ``idpessoa``, ``document`` and ``clue`` for candidates linked to their block by a significant co-debtor.

    Candidates are grouped by certificate and block. Only one representative per group is joined to the certificate's
    other debtors, so the cost stays linear even when many debtors on a certificate share a name.
    """
    counts = (
        ledger.links.groupBy("numcda")
        .agg((count("*") - 1).alias("others"))
        .filter(col("others") > 0)
    )
    joint_links = materialize(ledger.with_debtors(counts))
    degrees = joint_links.groupBy(col("idpessoa").alias("partner")).agg(
        F.sum("others").alias("ties")
    )
    candidate_links = materialize(
        salted_join(joint_links, candidates, "idpessoa", left_hot=ledger.busy_debtors)
    )
    representative = F.min(struct("document", "idpessoa")).alias("first")
    groups = candidate_links.groupBy("numcda", "block", "others", "local_share").agg(
        count("*").alias("namesakes"), representative
    )

    def is_significant(degree_column: str) -> Column:
        return (col(degree_column) - col("namesakes")) * col("local_share") < threshold

    # A certificate's debtors outside the block give a lower bound on each co-debtor's degree, so pruning these groups
    # early does not change the result.
    groups = materialize(
        groups.filter(is_significant("others")).select("*", "first.*").drop("first")
    )
    hot_keys = ledger.busy_debtors.named("partner")
    pairs = with_partners(groups, joint_links, "numcda", "idpessoa")
    block_members = candidates.select(
        col("idpessoa").alias("partner"), "block", lit(True).alias("is_namesake")
    )
    pairs = salted_join(
        pairs, block_members, ["partner", "block"], "left", left_hot=hot_keys
    )
    pairs = materialize(pairs.filter(col("is_namesake").isNull()))
    weights = pairs.groupBy("partner", "block", "local_share").agg(
        F.sum("namesakes").alias("namesakes")
    )
    accepted = salted_join(
        weights, degrees, "partner", left_hot=hot_keys.spread("block")
    ).filter(is_significant("ties"))
    pairs = materialize(
        salted_join(
            pairs,
            accepted.select("partner", "block"),
            ["partner", "block"],
            left_hot=hot_keys,
        )
    )

    matched_groups = pairs.select("numcda", "block").distinct()
    members = salted_join(
        candidate_links,
        matched_groups,
        ["numcda", "block"],
        left_hot=ledger.crowded_certificates,
    )
    return union_all(
        df.select(
            "idpessoa",
            "document",
            concat_ws("/", "block", lit(link_column), link_column).alias("clue"),
        )
        for df, link_column in ((pairs, "partner"), (members, "numcda"))
    )
