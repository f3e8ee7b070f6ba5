"""Impute recovery scores for certificates that have no score from the external scorer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from arrears.functions.numbers import magnitude_band
from arrears.models.chance import (
    enrolment_decades,
    fit_probability_model,
    is_held_out,
    with_probability,
)
from arrears.plans.ledger import Ledger
from arrears.sources.scratch import materialize

_CODES = ("idnaturezadivida", "codsituacaocda", "codfasecobranca", "balance_band")


def impute_scores(ledger: Ledger) -> DataFrame:
    """Return each certificate's ``score`` and ``predicted_score``, plus the first non-null one as ``final_score``."""
    derived_columns = {
        "balance_band": magnitude_band(col("balance")),
        "decades": enrolment_decades(),
        "held_out": is_held_out(),
    }
    certificates = ledger.with_score(ledger.certificates).withColumns(derived_columns)
    features_df = materialize(
        certificates.select("numcda", "score", "held_out", "decades", *_CODES)
    )
    training_df = features_df.filter(col("score").isNotNull() & ~col("held_out"))
    model = fit_probability_model(training_df, col("score"), _CODES, ["decades"])
    return with_probability(features_df, model, "predicted_score").select(
        "numcda",
        "score",
        "held_out",
        "predicted_score",
        coalesce("score", "predicted_score").alias("final_score"),
    )
