"""The nightly job: load the warehouse, then publish its summary reports as JSON."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from arrears.operators.frames import empty_frame, union_all
from arrears.plans import reports
from arrears.plans.report_sources import ReportSource, WarehouseSource
from arrears.session import map_concurrently
from arrears.sources import filesystem
from arrears.sources.json_records import read_json_records, write_json_records
from arrears.warehouse.refresh import LoadResult, refresh
from arrears.warehouse.store import Warehouse


@dataclass(frozen=True)
class PublishedReport:
    compute: Callable[[ReportSource], DataFrame]
    fields: str

    def records(self, source: ReportSource) -> DataFrame:
        """Compute the report and rename its columns to match the published schema."""
        return self.compute(source).toDF(*StructType.fromDDL(self.fields).names)


# Each report's output schema. Consumers depend on the exact field names, and the order must match the report's columns.
PUBLISHED_REPORTS = {
    "count_by_nature": PublishedReport(
        reports.count_by_nature, "name string, Quantidade bigint"
    ),
    "balance_by_nature": PublishedReport(
        reports.balance_by_nature, "name string, Saldo decimal(28,2)"
    ),
    "enrolments_by_year": PublishedReport(
        reports.enrolments_by_year, "ano int, Quantidade bigint"
    ),
    "status_distribution": PublishedReport(
        reports.status_distribution,
        "name string, `Em cobranca` double, Cancelada double, Quitada double",
    ),
    "cumulative_balance": PublishedReport(
        reports.cumulative_balance,
        "Percentil int, IPTU double, ISS double, Taxas double, Multas double, ITBI double",
    ),
}


def publish_reports(warehouse: Warehouse, location: str) -> None:
    """Compute each report from the warehouse tables and overwrite ``<location>/<report>``."""
    source = WarehouseSource(warehouse.read())

    def publish(name: str) -> None:
        write_json_records(PUBLISHED_REPORTS[name].records(source), location, name)

    map_concurrently(warehouse.spark, publish, PUBLISHED_REPORTS)


def load_and_publish(
    warehouse: Warehouse, csv_folder: str, location: str
) -> LoadResult:
    """Refresh the warehouse and publish its reports. A failed load raises before any report is written."""
    result = refresh(warehouse, csv_folder)
    publish_reports(warehouse, location)
    return result


def read_published_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Unpivot the published reports to one row per metric, keyed by report, first column value and field name."""
    metric_dfs = [
        empty_frame(
            spark, "report string, record_key string, field_name string, amount double"
        )
    ]
    for name, report in PUBLISHED_REPORTS.items():
        if filesystem.exists(spark, f"{location}/{name}"):
            schema = StructType.fromDDL(report.fields)
            key_column, *metric_columns = schema.names
            id_columns = [
                lit(name).alias("report"),
                col(key_column).cast("string").alias("record_key"),
            ]
            values = [col(column).cast("double") for column in metric_columns]
            records = read_json_records(spark, location, name, schema).select(
                *id_columns, *values
            )
            metric_dfs.append(
                records.unpivot(
                    ["report", "record_key"], metric_columns, "field_name", "amount"
                )
            )
    return union_all(metric_dfs)
