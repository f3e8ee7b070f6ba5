"""Warehouse storage: five Parquet tables under one location."""

from pyspark.sql import SparkSession

from arrears.session import map_concurrently
from arrears.sources import filesystem
from arrears.sources.batch_tables import BatchTable
from arrears.sources.extracts import SCHEMAS
from arrears.sources.scratch import COMPACT_PARQUET_OPTIONS
from arrears.warehouse.schema import FACT, TABLES, StarSchema, Table


class IncompleteLoadError(Exception):
    """Raised when a load has started but not finished. Rerun the load to recover."""


class Warehouse:
    """Reads and replaces the tables. Facts are truncated first and written last, so they mark a completed load."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location

    def table(self, table: Table) -> BatchTable:
        options = dict(COMPACT_PARQUET_OPTIONS)
        if table.looked_up_by:
            # A Bloom filter lets point lookups skip row groups regardless of sort order.
            options[f"parquet.bloom.filter.enabled#{table.looked_up_by}"] = "true"
            options["parquet.bloom.filter.adaptive.enabled"] = "true"
        return BatchTable(
            self.spark, f"{self.location}/{table.name}", table.columns, options
        )

    def quarantine(self) -> BatchTable:
        """Return the table of full certificate rows rejected by appends since the last full load, with ``reason``."""
        schema = f"{SCHEMAS['certificate_updates']}, reason string"
        return BatchTable(
            self.spark, f"{self.location}/quarantined_certificates", schema
        )

    def is_loaded(self) -> bool:
        return bool(self.table(FACT).batches())

    def read(self) -> StarSchema:
        """Read the stored tables, or return empty DataFrames with their schemas if nothing was ever loaded."""
        tables = [self.table(table) for table in TABLES]
        if not self.is_loaded() and any(table.exists() for table in tables):
            raise IncompleteLoadError(
                f"The last load into {self.location} has not finished."
            )
        return StarSchema(*[table.read() for table in tables])

    def replace(self, star: StarSchema) -> None:
        """Overwrite all previously loaded data with ``star``."""
        tables = [*map(self.table, reversed(TABLES)), self.quarantine()]
        for table in tables:
            table.refuse_foreign_files()
        for table in tables:
            table.truncate()
        map_concurrently(
            self.spark,
            lambda pair: self.table(pair[0]).append(pair[1]),
            star.dimensions(),
        )
        self.table(FACT).append(star.fact)
        self.update_catalog()

    def add_to_catalog(self, database: str = "default") -> None:
        """Register the five tables as persistent views in a catalog database, now or on the first load.

        A marker file records the registration, so later loads, appends and merges from any session update the views.
        """
        filesystem.touch(self.spark, f"{self.location}/_catalog/{database}")
        self.update_catalog()

    def update_catalog(self) -> None:
        """Point the persistent views at the current batches. Views keep sessions from caching stale file listings."""
        for marker in (
            filesystem.glob(self.spark, f"{self.location}/_catalog/*")
            if self.is_loaded()
            else []
        ):
            location, _, database = marker.rsplit("/", 2)
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}"
            )
            for table in TABLES:
                batch_ids = ",".join(map(str, self.table(table).current_batches()))
                path_glob = _quote_identifier(
                    f"{location}/{table.name}/batch={{{batch_ids}}}"
                )
                view_name = f"{_quote_identifier(database)}.{table.name}"
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {view_name} AS SELECT * FROM parquet.{path_glob}"
                )

    def register_views(self) -> None:
        """Register the current snapshot of the five tables as session-scoped temporary views."""
        for table, df in self.read():
            df.createOrReplaceTempView(table.name)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
