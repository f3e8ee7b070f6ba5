"""Read and write the warehouse tables in a relational database over JDBC."""

import math
import sys
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, count_if, length, lit

from arrears.functions.numbers import MONEY, money_sum
from arrears.operators.frames import empty_frame, sum_or_zero, union_all
from arrears.session import map_concurrently
from arrears.settings import JDBC_CONNECTIONS
from arrears.sources.embedded_database import embedded_database
from arrears.sources.scratch import materialize
from arrears.warehouse.schema import DIMENSIONS, FACT, TABLES, StarSchema, Table

URL_SETTING = "spark.arrears.jdbc.url"


@dataclass(frozen=True)
class Database:
    """A database identified by a JDBC URL. ``options``, such as ``user``, are passed to Spark's JDBC source.

    ``spark.arrears.jdbc.connections`` sets the number of concurrent connections per table. If the database doesn't
    support infinite doubles, set ``has_infinity`` to False to store infinity as the largest finite double.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    has_infinity: bool = True

    def replace(self, star: StarSchema, max_attempts: int = 3) -> None:
        """Overwrite the contents of the five tables, creating any that don't exist.

        Existing tables are emptied, which preserves their constraints and grants. Facts are cleared first and
        loaded last, so foreign keys hold throughout. Losing an executor just after it commits causes duplicate
        inserts, so row counts are verified afterwards and the load is retried on a mismatch.
        """
        self.create_tables()
        for _ in range(max_attempts):
            self._clear()
            map_concurrently(
                self.spark, lambda pair: self._insert(*pair), star.dimensions()
            )
            self._insert(FACT, star.fact)
            if all(
                map_concurrently(
                    self.spark, lambda pair: self._holds_as_many(*pair), star
                )
            ):
                return
        raise RuntimeError(
            f"The database's row counts were still wrong after {max_attempts} loads."
        )

    def read(self) -> StarSchema:
        """Read the five tables in parallel, partitioning each by primary key range."""
        return StarSchema(*map_concurrently(self.spark, self._read, TABLES))

    def snapshot(self) -> StarSchema:
        """Materialize the five tables in scratch space, so multiple reports share a single database read."""
        return StarSchema(
            *map_concurrently(
                self.spark, lambda table: materialize(self._read(table)), TABLES
            )
        )

    @contextmanager
    def connection(self) -> Iterator[JavaObject]:
        """Open a JDBC connection on the Spark driver, for statements that Spark's JDBC source doesn't support."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection

    def create_tables(self) -> None:
        """Create the tables that don't exist, with the column types of Spark's dialect and no constraints."""
        for table in TABLES:
            empty_frame(self.spark, table.columns).write.save(
                format="jdbc", mode="ignore", **self._options(table)
            )

    def _options(self, table: Table) -> dict[str, str]:
        return {
            "batchsize": "10000",
            "fetchsize": "10000",
            **self.options,
            "url": self.url,
            "dbtable": table.name,
        }

    def _clear(self) -> None:
        """Empty all tables. Dimensions use DELETE: a foreign key blocks TRUNCATE even with no referencing rows."""
        with self.connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            statement.execute(f"TRUNCATE TABLE {FACT.name}")
            for table in DIMENSIONS:
                statement.execute(f"DELETE FROM {table.name}")

    def _insert(self, table: Table, df: DataFrame) -> None:
        df = self._swap(table.conform(df), math.inf, sys.float_info.max)
        writer = df.write.format("jdbc").options(**self._options(table))
        writer.option("numPartitions", JDBC_CONNECTIONS.of(self.spark)).mode(
            "append"
        ).save()

    def _holds_as_many(self, table: Table, df: DataFrame) -> bool:
        return self._aggregate(table, "COUNT(*) AS row_count")[0] == df.count()

    def _aggregate(self, table: Table, expressions: str) -> Row:
        reader = self.spark.read.format("jdbc").options(**self._options(table))
        return reader.load(
            dbtable=f"(SELECT {expressions} FROM {table.name}) totals"
        ).first()

    def _read(self, table: Table) -> DataFrame:
        quoted_key = f'"{table.primary_key}"'
        min_key, max_key = self._aggregate(
            table, f"MIN({quoted_key}) AS lowest, MAX({quoted_key}) AS highest"
        )
        df = self.spark.read.format("jdbc").load(
            **self._options(table),
            partitionColumn=table.primary_key,
            lowerBound=min_key or 0,
            upperBound=max_key or 0,
            numPartitions=JDBC_CONNECTIONS.of(self.spark),
        )
        return self._swap(table.conform(df), sys.float_info.max, math.inf)

    def _swap(self, df: DataFrame, to_replace: float, replacement: float) -> DataFrame:
        double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
        if self.has_infinity or not double_cols:
            return df
        return df.replace(
            {to_replace: replacement, -to_replace: -replacement}, subset=double_cols
        )


@contextmanager
def configured_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database at ``spark.arrears.jdbc.url``, or an embedded one if it is unset in a local session."""
    url = spark.conf.get(URL_SETTING, None)
    if url:
        yield Database(spark, url)
    else:
        with embedded_database(spark) as url:
            yield Database(spark, url, has_infinity=False)


def compute_control_totals(star: StarSchema) -> DataFrame:
    """Compute per-table totals for detecting data loss in a transfer: rows, nulls, text length and balance."""
    totals = []
    for table, df in star:
        string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
        balance = col("valor_saldo") if table is FACT else lit(None).cast(MONEY)
        totals.append(
            df.agg(
                lit(table.name).alias("table_name"),
                count("*").alias("row_count"),
                sum(count_if(col(name).isNull()) for name in df.columns).alias(
                    "null_cells"
                ),
                lit(sum(sum_or_zero(length(name)) for name in string_cols))
                .cast("bigint")
                .alias("text_length"),
                money_sum(balance).alias("total_saldo"),
            )
        )
    return union_all(totals)
