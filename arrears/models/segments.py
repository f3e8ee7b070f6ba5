"""Cluster debtors into segments that call for different collection strategies."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    count_if,
    floor,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
    when,
)

from arrears.functions.labels import is_paid
from arrears.functions.numbers import money_sum_or_zero, ratio
from arrears.models.convergence import MAX_ITERATIONS, warn_if_not_converged
from arrears.plans.ledger import Ledger
from arrears.session import map_concurrently
from arrears.sources.scratch import materialize

# Grid cells per standard deviation, used to bin debtors before clustering.
_GRID = 25
_NUM_RESTARTS = 4


def segment_debtors(ledger: Ledger, num_segments: int = 5) -> DataFrame:
    """Return each debtor's certificate count, total positive balance, paid share and k-means ``segment``.

    For clustering, the first two features are log-transformed and all three are standardised. Segments are numbered
    by ascending certificate count. K-means runs on weighted grid cells, whose count barely grows with the number
    of debtors.
    """
    debtors = (
        ledger.with_status(ledger.with_debtors(ledger.certificates))
        .groupBy("idpessoa")
        .agg(
            count("*").alias("certificate_count"),
            money_sum_or_zero(when(F.col("balance") > 0, F.col("balance"))).alias(
                "total_balance"
            ),
            ratio(count_if(is_paid(F.col("status_name"))), count("*")).alias(
                "paid_share"
            ),
        )
    )
    debtors = materialize(debtors)
    features = _standardise(
        debtors, [log("certificate_count"), log1p("total_balance"), F.col("paid_share")]
    )
    centroids = _fit_centroids(debtors, features, num_segments)
    distances = array(
        *[
            sum((col - coord) ** 2 for col, coord in zip(features, centroid))
            for centroid in centroids
        ]
    )
    return debtors.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )


def _standardise(df: DataFrame, features: list[Column]) -> list[Column]:
    stats = df.agg(*[struct(avg(col), stddev_pop(col)) for col in features]).first()
    return [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(features, stats)
    ]


def _fit_centroids(
    debtors: DataFrame, features: list[Column], num_segments: int
) -> list[list[float]]:
    def aggregate_by_cell(cell_keys: list[Column]) -> DataFrame:
        centroid = array_to_vector(array(*[avg(col) for col in features]))
        grouped = debtors.groupBy(array(*cell_keys).alias("cell"))
        return materialize(
            grouped.agg(centroid.alias("features"), count("*").alias("debtors"))
        )

    cells = aggregate_by_cell([floor(col * _GRID) for col in features])
    if cells.count() <= num_segments:
        cells = aggregate_by_cell(features)
        if cells.count() <= num_segments:
            return sorted(cell.features.tolist() for cell in cells.collect()) or [
                [0.0] * len(features)
            ]

    # k-means can converge to a poor local optimum, so run it with several seeds.
    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_segments,
            weightCol="debtors",
            seed=seed,
            initSteps=3,
            tol=5e-3,
            solver="row",
        )
        return kmeans.setMaxIter(MAX_ITERATIONS).fit(cells)

    models = map_concurrently(debtors.sparkSession, fit_kmeans, range(_NUM_RESTARTS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    warn_if_not_converged("clustering", best_model.summary.numIter, MAX_ITERATIONS)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())
