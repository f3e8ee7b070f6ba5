"""Parquet tables written in numbered batches, so that retrying a write is idempotent."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from arrears.operators.frames import conform, empty_frame
from arrears.operators.joins import KeyFilter, null_safe_join
from arrears.operators.ranking import keep_first
from arrears.sources import filesystem
from arrears.sources.scratch import materialize

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class BatchTable:
    """A table with one ``batch=N`` partition per write.

    A batch is committed once its folder has a ``_SUCCESS`` marker. Writing the same batch ID again overwrites it,
    which makes job restarts safe. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._options = {**_SUCCESS_MARKER_OPTIONS, **(options or {})}

    def exists(self) -> bool:
        return filesystem.exists(self.spark, self.path)

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return self._marked("_SUCCESS")

    def current_batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs (below ``before``, if given), starting at the latest snapshot among them."""
        batch_ids = [n for n in self.batches() if before is None or n < before]
        start_id = max(set(self._marked("_SNAPSHOT")) & set(batch_ids), default=0)
        return [n for n in batch_ids if n >= start_id]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the batches returned by :meth:`current_batches`."""
        return self._scan(self.current_batches(before)).drop("batch")

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` as a batch, matching columns by name, and return the stored rows."""
        conform(df, self.schema).write.mode("overwrite").options(
            **self._options
        ).parquet(self._folder(batch_id))
        return self._scan([batch_id]).drop("batch")

    def append(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next batch and return the stored rows."""
        return self.write(df, max(self.batches(), default=-1) + 1)

    def append_if_any(self, df: DataFrame) -> None:
        """Append ``df`` unless it is empty."""
        df = materialize(df)
        if not df.isEmpty():
            self.append(df)

    def supersede(self, df: DataFrame) -> None:
        """Write ``df`` as a snapshot that supersedes all earlier batches once committed."""
        folder = self._folder(max(self.batches(), default=-1) + 1)
        no_marker_options = self._options | dict.fromkeys(
            _SUCCESS_MARKER_OPTIONS, "false"
        )
        conform(df, self.schema).write.mode("overwrite").options(
            **no_marker_options
        ).parquet(folder)
        for marker in ("_SNAPSHOT", "_SUCCESS"):
            filesystem.touch(self.spark, f"{folder}/{marker}")

    def truncate(self) -> None:
        """Remove all rows, after checking that the table's folder contains no unrelated files."""
        if self.exists():
            self.refuse_foreign_files()
            writer = (
                self._scan([])
                .write.partitionBy("batch")
                .option("partitionOverwriteMode", "static")
            )
            writer.mode("overwrite").parquet(self.path)

    def refuse_foreign_files(self) -> None:
        """Raise if the folder contains anything but batches and Spark markers, to guard against a mistyped path."""
        for path in filesystem.glob(self.spark, f"{self.path}/*"):
            if not path.split("/")[-1].startswith(
                ("batch=", "_SUCCESS", "_temporary", ".")
            ):
                raise FileExistsError(
                    f"{path} is not part of the table; refusing to overwrite it."
                )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def _marked(self, marker: str) -> list[int]:
        marker_paths = filesystem.glob(self.spark, f"{self.path}/batch=*/{marker}")
        return sorted(
            int(path.split("/")[-2].removeprefix("batch=")) for path in marker_paths
        )

    def _scan(self, batch_ids: Sequence[int]) -> DataFrame:
        schema = f"{self.schema}, batch bigint"
        if not batch_ids:
            return empty_frame(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(self._folder, batch_ids))
        )


class KeyedTable(BatchTable):
    """A merge-on-read table: each batch contains only upserts, and reads return the latest row per key.

    Write cost therefore scales with the changes, not the table size. Every ``snapshot_every`` batches, a
    full snapshot is written, and readers start from the latest snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 50,
    ):
        super().__init__(spark, path, schema)
        self._keys = keys
        self._snapshot_every = snapshot_every

    def read(
        self, before: int | None = None, only: KeyFilter | None = None
    ) -> DataFrame:
        """Return the latest row per key from the batches below ``before``; ``only`` filters the scan by key."""
        batch_ids = self.current_batches(before)
        base, changes = (
            only.narrow(df) if only else df
            for df in map(self._scan, (batch_ids[:1], batch_ids[1:]))
        )
        return self._overlaid(
            base, keep_first(changes, self._keys, [desc("batch")])
        ).drop("batch")

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert ``df``, which must have at most one row per key, and return the contents of the written batch."""
        if batch_id == 0 or batch_id % self._snapshot_every:
            return super().write(df, batch_id)
        changes = materialize(conform(df, self.schema))
        snapshot = super().write(
            self._overlaid(self.read(before=batch_id), changes), batch_id
        )
        filesystem.touch(self.spark, f"{self._folder(batch_id)}/_SNAPSHOT")
        return snapshot

    def _overlaid(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        """Upsert using an anti join, which unlike a window avoids shuffling ``base`` when ``changes`` is small."""
        return null_safe_join(
            base, changes.select(*self._keys), self._keys, "left_anti"
        ).unionByName(changes)
