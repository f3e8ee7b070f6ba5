"""Analysis of the joint liability graph, in which debtors are connected by shared certificates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, least, when

from arrears.functions.numbers import money_sum
from arrears.operators.centrality import page_rank
from arrears.operators.components import with_component_summary
from arrears.operators.pairs import unordered_pairs
from arrears.operators.reach import nearest_origins
from arrears.plans.ledger import Ledger
from arrears.sources.scratch import materialize


def _build_liabilities(ledger: Ledger) -> DataFrame:
    """Return one row per certificate and debtor, with its ``balance``, count of ``debtors`` and ``lowest`` debtor id."""
    stats = ledger.links.groupBy("numcda").agg(
        count("*").alias("debtors"), F.min("idpessoa").alias("lowest")
    )
    return ledger.with_debtors(
        ledger.certificates.select("numcda", "balance").join(stats, "numcda")
    )


def _filter_joint_liabilities(liabilities: DataFrame) -> DataFrame:
    return liabilities.filter(col("debtors") > 1)


def _build_memberships(liabilities: DataFrame) -> DataFrame:
    return _filter_joint_liabilities(liabilities).select(
        col("idpessoa").alias("node"), col("numcda").alias("group")
    )


def find_codebtor_pairs(ledger: Ledger) -> DataFrame:
    """Return each pair of co-debtors with the count and total balance of their shared certificates.

    A certificate with n debtors produces n(n-1)/2 rows. See :func:`find_codebtor_groups` for a linear-size alternative.
    """
    shared = materialize(
        _filter_joint_liabilities(_build_liabilities(ledger)).select(
            "numcda", "idpessoa", "balance"
        )
    )
    return (
        unordered_pairs(shared, "numcda", "idpessoa")
        .groupBy(
            least("idpessoa", "partner").alias("person_a"),
            greatest("idpessoa", "partner").alias("person_b"),
        )
        .agg(
            count("*").alias("shared_count"),
            money_sum("balance").alias("shared_balance"),
        )
    )


def find_codebtor_groups(ledger: Ledger) -> DataFrame:
    """Return each debtor's connected component, with its size and the total balance of its certificates."""
    liabilities = materialize(
        _build_liabilities(ledger).select("idpessoa", "lowest", "balance")
    )
    is_lowest = col("idpessoa") == col("lowest")
    edges = (
        liabilities.filter(~is_lowest)
        .select("idpessoa", "lowest")
        .distinct()
        .toDF("a", "b")
    )
    # Attribute each certificate's balance only to its lowest debtor id to avoid double counting within the component.
    debtors = liabilities.groupBy("idpessoa").agg(
        F.sum(when(is_lowest, col("balance"))).alias("balance")
    )
    component_aggs = [
        F.min("idpessoa").alias("group_id"),
        count("*").alias("group_size"),
        money_sum("balance").alias("group_balance"),
    ]
    return with_component_summary(debtors, "idpessoa", edges, component_aggs).drop(
        "balance"
    )


def compute_debtor_pagerank(ledger: Ledger) -> DataFrame:
    """Compute the PageRank (to within 1%) and co-debtor count of each debtor with at least one co-debtor."""
    ranks = page_rank(materialize(_build_memberships(_build_liabilities(ledger))))
    return ranks.toDF("idpessoa", "neighbour_count", "influence")


def compute_hops_from_top_debtors(ledger: Ledger, top_n: int = 10) -> DataFrame:
    """Return the nearest origin and hop count for each debtor reachable from the ``top_n`` by certificate count."""
    liabilities = materialize(
        _build_liabilities(ledger).select("numcda", "idpessoa", "debtors")
    )
    top_debtors = (
        liabilities.groupBy("idpessoa")
        .count()
        .orderBy(desc("count"), "idpessoa")
        .limit(top_n)
    )
    reachable = nearest_origins(
        _build_memberships(liabilities),
        top_debtors.select(col("idpessoa").alias("node")),
    )
    return reachable.toDF("idpessoa", "hops", "origin_id")
