"""Payment probability model for certificates, trained on the portfolio itself.

A certificate's status, status date and balance are excluded from the features to avoid target leakage.
"""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log1p,
    when,
    year,
)

from arrears.functions.labels import PAID
from arrears.models.chance import (
    enrolment_decades,
    fit_probability_model,
    is_held_out,
    with_probability,
)
from arrears.operators.joins import salted_join
from arrears.plans.ledger import Ledger
from arrears.sources.parquet_tables import replace_table
from arrears.sources.scratch import materialize

_CODES = ("idnaturezadivida", "codfasecobranca", "enrolled_late")
_NUMBERS = (
    "decades",
    "log_debtors",
    "company_share",
    "documented_share",
    "paid_record",
    "unpaid_record",
)

# Number of certificates at which a debtor's payment history reaches half its full weight.
_RECORD_SMOOTHING = 8


@dataclass(frozen=True)
class PaymentModel:
    """A fitted regression with per-debtor ``paid_before`` and ``unpaid_before`` counts from the training set."""

    regression: PipelineModel
    debtor_records: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "PaymentModel":
        return cls(
            PipelineModel.load(f"{location}/regression"),
            spark.read.parquet(f"{location}/debtor_records"),
        )

    def save(self, location: str) -> None:
        replace_table(self.debtor_records, location, "debtor_records")
        self.regression.write().overwrite().save(f"{location}/regression")

    def score(self, ledger: Ledger) -> DataFrame:
        """Return ``numcda`` and ``p_paid`` for certificates assumed not to be in the training set."""
        unlabelled_df = ledger.certificates.withColumn(
            "taught", lit(None).cast("boolean")
        )
        features_df = _with_features(ledger, unlabelled_df, self.debtor_records)
        return with_probability(features_df, self.regression, "p_paid").select(
            "numcda", "p_paid"
        )


def train(ledger: Ledger) -> tuple[PaymentModel, DataFrame]:
    """Train on the certificates that have a status name and are not in the holdout set.

    Returns the model and a DataFrame with every certificate's ``paid``, ``held_out`` and ``p_paid``.
    """
    labelled_df = ledger.with_status(ledger.certificates).select(
        "numcda",
        "idnaturezadivida",
        "codfasecobranca",
        "anoinscricao",
        "registered_on",
        (col("status_name") == PAID).alias("paid"),
        is_held_out().alias("held_out"),
    )
    labelled_df = materialize(
        labelled_df.withColumn("taught", when(~col("held_out"), col("paid")))
    )
    label = col("taught")
    debtor_records = (
        ledger.with_debtors(labelled_df.filter(label.isNotNull()))
        .groupBy("idpessoa")
        .agg(
            count_if(label).alias("paid_before"),
            count_if(~label).alias("unpaid_before"),
        )
    )
    debtor_records = materialize(debtor_records)
    features_df = materialize(_with_features(ledger, labelled_df, debtor_records))
    regression = fit_probability_model(
        features_df.filter(label.isNotNull()), label, _CODES, _NUMBERS
    )
    scored_df = with_probability(features_df, regression, "p_paid").select(
        "numcda", "paid", "held_out", "p_paid"
    )
    return PaymentModel(regression, debtor_records), scored_df


def _with_features(
    ledger: Ledger, certificates: DataFrame, debtor_records: DataFrame
) -> DataFrame:
    """Add the model features. Debtor counts are leave-one-out: they exclude the certificate's own ``taught`` label."""
    persons = ledger.persons.select(
        "idpessoa",
        "is_company",
        (coalesce("numcpf", "numcnpj") > 0).alias("documented"),
    )
    liabilities = ledger.with_debtors(certificates.select("numcda", "taught"))
    enriched_df = salted_join(
        liabilities,
        persons.join(debtor_records, "idpessoa", "full"),
        "idpessoa",
        "left",
        left_hot=ledger.busy_debtors,
    ).fillna(0, ["paid_before", "unpaid_before"])

    paid_count = col("paid_before") - col("taught").eqNullSafe(True).cast("int")
    unpaid_count = col("unpaid_before") - col("taught").eqNullSafe(False).cast("int")
    debtor_features = enriched_df.groupBy("numcda").agg(
        log1p(count("*")).alias("log_debtors"),
        (count_if("is_company") / count("*")).alias("company_share"),
        (count_if("documented") / count("*")).alias("documented_share"),
        avg(paid_count / (paid_count + unpaid_count + _RECORD_SMOOTHING)).alias(
            "paid_record"
        ),
        avg(unpaid_count / (paid_count + unpaid_count + _RECORD_SMOOTHING)).alias(
            "unpaid_record"
        ),
    )
    derived_columns = {
        "decades": enrolment_decades(),
        "enrolled_late": col("anoinscricao") > year("registered_on"),
    }
    return certificates.join(debtor_features, "numcda", "left").withColumns(
        derived_columns
    )
