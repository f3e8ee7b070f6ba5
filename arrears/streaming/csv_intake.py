"""Ingest raw certificate CSV files from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from arrears.sources.csv_lines import with_file_metadata, scan_text
from arrears.sources.extracts import CERTIFICATE_FIELDS
from arrears.sources.scratch import materialize
from arrears.streaming.job import StreamJob
from arrears.warehouse.facts import fact_rejection_reason


def stream_landing_files(
    spark: SparkSession, landing_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream lines from the UTF-8 files under ``landing_dir``. Files must arrive atomically and never be modified."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return with_file_metadata(reader.text(landing_dir))


class CsvIngestion(StreamJob):
    """Parses each file from :func:`stream_landing_files` using its own header.

    Lines that pass fact validation are accepted. The rest are quarantined with their rejection reason and raw text.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        schema = f"file_name string, record_no bigint, outcome string, {CERTIFICATE_FIELDS}, raw_line string"
        self.accepted = self._table("accepted_lines", schema)
        self.quarantine = self._table("refused_lines", schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        rejection_reason = when(col("rejected"), "malformed").otherwise(
            fact_rejection_reason()
        )
        rejected_line = when(rejection_reason.isNotNull(), col("raw_line"))
        validation_cols = {
            "outcome": coalesce(rejection_reason, lit("accepted")),
            "raw_line": rejected_line,
        }
        records = materialize(
            scan_text(batch_df, CERTIFICATE_FIELDS).withColumns(validation_cols)
        )
        self.quarantine.write(records.filter(col("outcome") != "accepted"), batch_id)
        self.accepted.write(records.filter(col("outcome") == "accepted"), batch_id)

    def result(self) -> DataFrame:
        return self.accepted.read().union(self.quarantine.read())
