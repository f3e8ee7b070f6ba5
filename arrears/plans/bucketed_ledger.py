"""A ledger precomputed into bucketed tables, for running many analyses on the same extracts."""

from pyspark.sql import DataFrame

from arrears.plans.ledger import Ledger
from arrears.session import map_concurrently
from arrears.settings import SHUFFLE_PARTITIONS
from arrears.sources.extracts import Extracts

_BUCKET_KEYS = {
    "certificates": "numcda",
    "scores": "numcda",
    "links": "numcda",
    "persons": "idpessoa",
}


class BucketedLedger(Ledger):
    """A ledger that reads its large views from catalog tables named ``<prefix>_<view>``.

    Matching buckets let certificates join to their scores and debtors without a shuffle. This is a drop-in
    replacement for :class:`Ledger` as long as the extracts have not changed since :meth:`store`.
    """

    def __init__(self, extracts: Extracts, prefix: str = "ledger"):
        super().__init__(extracts)
        self.certificates = extracts.spark.table(f"{prefix}_certificates")
        self.scores = extracts.spark.table(f"{prefix}_scores")
        self.links = extracts.spark.table(f"{prefix}_links")
        self.persons = extracts.spark.table(f"{prefix}_persons")

    @classmethod
    def store(
        cls, extracts: Extracts, location: str, prefix: str = "ledger"
    ) -> "BucketedLedger":
        """Write the tables under ``location``, with one bucket per shuffle partition."""
        ledger = Ledger(extracts)
        num_buckets = SHUFFLE_PARTITIONS.of(extracts.spark)

        def write_view(view: str) -> None:
            df: DataFrame = getattr(ledger, view)
            bucket_key = _BUCKET_KEYS[view]
            table_name = f"{prefix}_{view}"
            if view == "links" and ledger.crowded_certificates:
                # Skip bucketing: a hot certificate's links would skew one bucket, and their join is salted anyway.
                writer = df.write
            else:
                writer = (
                    df.repartition(num_buckets, bucket_key)
                    .write.bucketBy(num_buckets, bucket_key)
                    .sortBy(bucket_key)
                )
            writer.saveAsTable(
                table_name,
                format="parquet",
                mode="overwrite",
                path=f"{location}/{table_name}",
            )

        map_concurrently(extracts.spark, write_view, _BUCKET_KEYS)
        return cls(extracts, prefix)
