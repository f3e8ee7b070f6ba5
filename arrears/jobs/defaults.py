"""Default job parameters. Dates are fixed so that reruns are reproducible."""

from datetime import date

from pyspark.sql import SparkSession

from arrears.sources.scratch import scratch_path

# The full extract is a year-end snapshot, and the update feed covers the following year.
EXTRACT_DAY = date(2024, 12, 31)
REPORTING_YEAR = EXTRACT_DAY.year + 1
REPORTING_DAY = date(REPORTING_YEAR, 12, 31)


def location_or_scratch(spark: SparkSession, location: str | None) -> str:
    return location or scratch_path(spark, "job")
