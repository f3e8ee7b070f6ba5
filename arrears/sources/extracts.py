"""Raw tables extracted from the tax system.

``src_pos`` is a row's position in its file. It is never null and is the tiebreaker between conflicting rows.
Any other value may be null, duplicated or unmatched.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from arrears.operators.frames import conform
from arrears.operators.joins import fits_broadcast
from arrears.operators.ranking import keep_first
from arrears.operators.skew import HotKeys, find_hot_keys

CERTIFICATE_FIELDS = (
    "numcda bigint, anoinscricao int, idnaturezadivida bigint, codsituacaocda bigint, "
    "datsituacao string, datcadastramento string, codfasecobranca int, valsaldo double"
)

SCHEMAS = {
    "certificates": f"src_pos bigint, {CERTIFICATE_FIELDS}",
    "recovery_scores": "src_pos bigint, numcda bigint, probrecuperacao double",
    "debtor_links": "src_pos bigint, numcda bigint, idpessoa bigint",
    "individuals": "src_pos bigint, idpessoa bigint, descnome string, numcpf bigint",
    "companies": "src_pos bigint, idpessoa bigint, descnome string, numcnpj bigint",
    "debt_natures": "src_pos bigint, idnaturezadivida bigint, nomnaturezadivida string, descnaturezadivida string",
    "debt_statuses": (
        "src_pos bigint, codsituacaocda bigint, nomsituacaocda string, codsituacaofiscal int, "
        "codfasecobranca int, codexigibilidade int, tiposituacao string"
    ),
    "certificate_updates": f"src_pos bigint, received_at timestamp_ntz, {CERTIFICATE_FIELDS}",
    "certificate_csv": "src_pos bigint, file_name string, raw_line string",
    "search_requests": (
        "request_id bigint, numcda string, minsaldo double, maxsaldo double, minano int, maxano int, "
        "natureza string, sort_by string, sort_order string, page_limit int, page_offset int"
    ),
    # The union of the seven files of a previous full load. Each row populates the columns of its source table.
    "prior_extract": (
        f"src_pos bigint, source_table string, {CERTIFICATE_FIELDS}, probrecuperacao double, idpessoa bigint, "
        "descnome string, numcpf bigint, numcnpj bigint, nomnaturezadivida string, descnaturezadivida string, "
        "nomsituacaocda string, codsituacaofiscal int, codexigibilidade int, tiposituacao string"
    ),
}

FULL_LOAD_EXTRACTS = (
    "certificates",
    "recovery_scores",
    "debtor_links",
    "individuals",
    "companies",
    "debt_natures",
    "debt_statuses",
)


class Extracts:
    """Access to the raw tables by name. Table loading and hot key detection are lazy and memoized."""

    def __init__(self, spark: SparkSession, loader: Callable[[str], DataFrame]):
        self.spark = spark
        self._load = loader
        self._tables: dict[str, DataFrame] = {}
        self._hot_keys: dict[tuple[str, str], HotKeys] = {}

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "Extracts":
        """Read tables from ``<folder>/<name>.parquet``, which may be a file or a directory."""
        return cls(
            spark,
            lambda name: spark.read.schema(SCHEMAS[name]).parquet(
                f"{folder}/{name}.parquet"
            ),
        )

    @classmethod
    def from_frames(
        cls, spark: SparkSession, tables: Mapping[str, DataFrame]
    ) -> "Extracts":
        """Wrap existing DataFrames whose columns match :data:`SCHEMAS`."""
        return cls(spark, tables.__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._load(name)
        return self._tables[name]

    def replacing(self, **overrides: DataFrame) -> "Extracts":
        """Return a copy of these extracts with the given tables replaced."""
        return Extracts(
            self.spark,
            lambda name: overrides[name] if name in overrides else self[name],
        )

    def prior(self) -> "Extracts":
        """Return the tables of the previous full extract."""
        prior_df = self["prior_extract"]
        return Extracts(
            self.spark,
            lambda name: conform(
                prior_df.filter(col("source_table") == name), SCHEMAS[name]
            ),
        )

    def code_list(self, name: str, key_col: str) -> DataFrame:
        """Return a lookup table with the first row for each code, broadcast if its row count allows."""
        lookup_df = keep_first(self[name], [key_col], ["src_pos"])
        return broadcast(lookup_df) if fits_broadcast(self[name]) else lookup_df

    def hot_keys(self, name: str, key_col: str) -> HotKeys:
        """Return the hot keys of a table's column, salted by ``src_pos`` unless the caller overrides it."""
        if (name, key_col) not in self._hot_keys:
            self._hot_keys[name, key_col] = find_hot_keys(self[name], key_col).spread(
                "src_pos"
            )
        return self._hot_keys[name, key_col]


def stream_extract(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a Parquet extract as a stream, including files added later."""
    # A single-alternative glob lets the extract be one file; a plain streaming path must be a directory.
    path = f"{folder}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
