"""Base class for streaming jobs, providing an output location, a checkpoint and idempotent writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from arrears.sources import filesystem
from arrears.sources.batch_tables import BatchTable, KeyedTable
from arrears.sources.scratch import temporary_scratch

# Late data is never dropped, so there is no watermark and state grows with the key count. RocksDB keeps it on disk.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Writes a stream to tables under ``location`` with exactly-once semantics.

    After a restart, Spark replays the uncommitted batch through :meth:`store` with the same batch ID and rows. A job
    must therefore write each table under that ID, and read only earlier batches of any table it is about to write.
    """

    output_mode = "append"

    # Enable in jobs that reuse a batch, so it is read from the source only once.
    caches_batch = False

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location
        self._checkpoint = f"{location}/checkpoints/{type(self).__name__}"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, whose state is managed by Spark."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering at interval ``every`` (e.g. ``"1 minute"``) or else until caught up."""
        self._refuse_foreign_tables()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store_and_tidy)
        )
        with _temporary_conf_defaults(
            stream_df.sparkSession, _ROCKSDB_STATE_STORE_CONF
        ):
            return writer.trigger(**trigger).start(checkpointLocation=self._checkpoint)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the :meth:`result`."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _refuse_foreign_tables(self) -> None:
        """Raise if tables have data but no checkpoint, since batch IDs would restart at 0 and overwrite that data."""
        if not filesystem.exists(self.spark, self._checkpoint):
            for table in vars(self).values():
                if isinstance(table, BatchTable) and table.batches():
                    raise RuntimeError(
                        f"{table.path} was not written under {self._checkpoint}; use a new location."
                    )

    def _store_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        try:
            with temporary_scratch(self.spark):
                self.store(
                    batch_df.persist() if self.caches_batch else batch_df, batch_id
                )
        finally:
            batch_df.unpersist()

    def _table(self, name: str, schema: str) -> BatchTable:
        return BatchTable(self.spark, f"{self.location}/{name}", schema)

    def _keyed_table(self, name: str, schema: str, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.location}/{name}", schema, keys)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not set on the session, so a query started in the block inherits them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
