"""Anomaly detection that ranks certificates by the rarity of their feature combinations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, greatest, lit, log2, struct

from arrears.functions.labels import is_settled
from arrears.functions.numbers import magnitude_band
from arrears.operators.joins import lookup_join
from arrears.operators.ranking import number_rows
from arrears.plans.ledger import Ledger
from arrears.session import map_concurrently
from arrears.sources.scratch import materialize

# Maps each feature to the parent features that its distribution is conditioned on.
DEPENDS_ON = {
    "nature": ("category",),
    "age_band": ("category",),
    "phase": ("age_band",),
    "status": ("phase",),
    "balance_band": ("nature", "settled"),
    "score_band": ("category", "phase", "settled"),
}


def rank_unusual(ledger: Ledger, as_of_year: int) -> DataFrame:
    """Return each certificate's 1-based ``unusual_rank``, anomaly score (``surprise``) and top contributing feature.

    A feature's surprisal is -log2 of its conditional probability given its parent features, and the anomaly score is
    the sum over all features. For example, a balance that is typical for property tax is anomalous for a parking fine.
    Nulls are treated as a separate category.
    """
    certificates = ledger.with_status(
        ledger.with_nature(ledger.with_score(ledger.certificates))
    )
    features = materialize(
        certificates.select(
            "numcda",
            "anoinscricao",
            "balance",
            "score",
            "category",
            col("name").alias("nature"),
            col("codfasecobranca").alias("phase"),
            col("status_name").alias("status"),
            is_settled(col("status_name")).alias("settled"),
            magnitude_band(as_of_year - col("anoinscricao").cast("bigint")).alias(
                "age_band"
            ),
            magnitude_band(col("balance")).alias("balance_band"),
            floor(col("score") * 10).alias("score_band"),
        )
    )
    lookups = map_concurrently(
        features.sparkSession,
        lambda feature: _trait_surprisal(features, feature),
        DEPENDS_ON,
    )
    joined = features
    for (feature, parents), lookup in zip(DEPENDS_ON.items(), lookups):
        joined = lookup_join(joined, lookup, [feature, *parents], spread_by="numcda")

    bits = {feature: col(f"{feature}_bits") for feature in DEPENDS_ON}
    top_feature = greatest(
        *[struct(bits[name].alias("bits"), lit(name).alias("trait")) for name in bits]
    )
    detail_cols = ["nature", "anoinscricao", "phase", "status", "balance", "score"]
    anomaly_cols = [
        sum(bits.values()).alias("surprise"),
        top_feature["trait"].alias("oddest_trait"),
    ]
    scored = joined.select("numcda", *anomaly_cols, *detail_cols)
    return number_rows(scored, [desc("surprise"), "numcda"], "unusual_rank").select(
        "unusual_rank", *scored.columns
    )


def _trait_surprisal(df: DataFrame, feature: str) -> DataFrame:
    parents = DEPENDS_ON[feature]
    bits = log2(F.sum("count").over(Window.partitionBy(*parents)) / col("count"))
    return materialize(
        df.groupBy(feature, *parents)
        .count()
        .select(feature, *parents, bits.alias(f"{feature}_bits"))
    )
