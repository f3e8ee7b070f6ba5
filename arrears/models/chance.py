"""Logistic regression that tolerates missing values, outliers and categories unseen in training."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from arrears.models.convergence import MAX_ITERATIONS, warn_if_not_converged
from arrears.operators.frames import union_all
from arrears.sources.scratch import materialize

_HASHED_FEATURES = 2**13

# Bins per unit when aggregating numeric features for training.
_GRID = 10

# Regularisation strength, in equivalent rows. It shrinks rare categories' coefficients and weakens as data grows.
_PENALTY_ROWS = 5


def is_held_out() -> Column:
    """Return whether a certificate is in the 20% holdout test set, which no model is trained on."""
    return col("numcda") % 5 == 0


def enrolment_decades() -> Column:
    """Return the enrolment year in decades since 2015, clipped so that outliers can't distort a fit."""
    year = col("anoinscricao")
    return when(
        year.isNotNull(), (least(greatest(year, lit(1970)), lit(2060)) - 2015) / 10
    )


def fit_probability_model(
    df: DataFrame,
    target: Column,
    cat_cols: Sequence[str],
    num_cols: Sequence[str],
    max_iterations: int = MAX_ITERATIONS,
) -> PipelineModel:
    """Fit a logistic regression to ``target``, a binary label or a probability, on a materialized DataFrame.

    Categorical features (``cat_cols``) are hashed, so no vocabulary is collected and unseen values are safe.
    Rows with the same categories and binned ``num_cols`` are aggregated, so training runs on far fewer, weighted rows.
    """
    examples = df.select(*cat_cols, *num_cols, target.cast("double").alias("target"))
    # Add one neutral example so that the fit is defined for empty or single-class input.
    examples = union_all(
        [
            examples,
            df.sparkSession.range(1, numPartitions=1).select(lit(0.5).alias("target")),
        ]
    )
    binned = examples.groupBy(
        *cat_cols,
        *[floor(col(name) * _GRID).alias(f"{name}_cell") for name in num_cols],
    ).agg(
        *[avg(name).alias(name) for name in num_cols],
        array(F.sum(1 - col("target")), F.sum("target")).alias("outcomes"),
    )
    weighted = binned.select(
        *cat_cols, *num_cols, posexplode("outcomes").alias("label", "weight")
    )

    hasher = FeatureHasher(
        inputCols=[*cat_cols, *num_cols],
        categoricalCols=list(cat_cols),
        outputCol="features",
        numFeatures=_HASHED_FEATURES,
    )
    reg_param = _PENALTY_ROWS / (df.count() + 1)
    regression = LogisticRegression(
        weightCol="weight",
        regParam=reg_param,
        standardization=False,
        maxIter=max_iterations,
        tol=1e-5,
    )
    model = Pipeline(stages=[hasher, regression]).fit(
        materialize(weighted.filter(col("weight") > 0))
    )
    warn_if_not_converged(
        "logistic regression", model.stages[-1].summary.totalIterations, max_iterations
    )
    return model


def with_probability(df: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    """Add the predicted probability as ``output_col``. Values are in [0, 1] and never null."""
    return model.transform(df).select(
        *df.columns, vector_to_array(col("probability"))[1].alias(output_col)
    )
