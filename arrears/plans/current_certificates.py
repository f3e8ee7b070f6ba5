"""A persisted table of each certificate's latest version, maintained by upserts from the update feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from arrears.operators.joins import KeyFilter
from arrears.plans.versions import (
    VERSION_ORDER,
    get_latest_versions,
    get_initial_versions,
    version_rejection_reason,
    get_update_versions,
)
from arrears.session import map_concurrently
from arrears.sources.batch_tables import BatchTable, KeyedTable
from arrears.sources.extracts import CERTIFICATE_FIELDS, SCHEMAS
from arrears.sources.scratch import materialize

_STORED_SCHEMA = f"{CERTIFICATE_FIELDS}, status_time timestamp_ntz, is_update boolean, src_pos bigint, in_extract boolean"


class CurrentCertificates:
    """Stores each certificate with its version ordering columns, so that only a newer version can replace it.

    Merges are therefore idempotent and independent of how the feed is batched or ordered.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.table = KeyedTable(
            spark, f"{location}/current_certificates", _STORED_SCHEMA, ["numcda"]
        )
        self.quarantine = BatchTable(
            spark,
            f"{location}/quarantined_updates",
            f"{SCHEMAS['certificate_updates']}, reason string",
        )

    def reset(self, certificates: DataFrame) -> None:
        """Truncate the table and reload it from a full extract."""
        self.table.truncate()
        self.table.append(
            get_initial_versions(certificates).withColumn("in_extract", lit(True))
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert updates that are newer than the stored version, and quarantine invalid ones."""
        map_concurrently(
            self.table.spark,
            lambda step: step(updates),
            [self._set_aside, self._store_newer],
        )

    def read(self) -> DataFrame:
        """Return the current certificates, each with its ``outcome``: inserted, updated or kept."""
        outcome = (
            when(~col("in_extract"), "inserted")
            .when(col("is_update"), "updated")
            .otherwise("kept")
        )
        return self.table.read().select(
            *StructType.fromDDL(CERTIFICATE_FIELDS).names, outcome.alias("outcome")
        )

    def _set_aside(self, updates: DataFrame) -> None:
        rejected = updates.withColumn("reason", version_rejection_reason()).filter(
            col("reason").isNotNull()
        )
        self.quarantine.append_if_any(
            rejected.distinct().join(self.quarantine.read(), "src_pos", "left_anti")
        )

    def _store_newer(self, updates: DataFrame) -> None:
        incoming = materialize(get_latest_versions(get_update_versions(updates)))
        version = struct(*VERSION_ORDER)
        current = self.table.read(only=KeyFilter(incoming, "numcda"))
        stored = current.select("numcda", "in_extract", version.alias("stored"))
        upserts = incoming.join(stored, "numcda", "left").filter(
            col("stored").isNull() | (version > col("stored"))
        )
        self.table.append_if_any(upserts.fillna(False, "in_extract"))
