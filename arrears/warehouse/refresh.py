"""Full reload: build and validate the entire star schema before replacing the stored tables."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from arrears.operators.frames import union_all
from arrears.sources.csv_extracts import read_csv_extracts
from arrears.sources.extracts import Extracts
from arrears.sources.scratch import materialize
from arrears.warehouse.constraints import find_violations
from arrears.warehouse.facts import build_star
from arrears.warehouse.schema import StarSchema
from arrears.warehouse.store import Warehouse


@dataclass(frozen=True)
class LoadResult:
    """The result of a load: the built tables, any constraint violations, and whether it was published."""

    warehouse: Warehouse
    built: StarSchema
    violations: DataFrame
    published: bool

    def summary(self) -> DataFrame:
        """Return the built, invalid and currently stored row counts for each table."""
        tagged_dfs = []
        for (table, built), (_, stored) in zip(self.built, self.warehouse.read()):
            dfs_by_tag = {
                "is_listed": built.sparkSession.range(1, numPartitions=1),
                "built": built,
                "stored": stored,
            }
            table_name = lit(table.name).alias("table_name")
            tagged_dfs += [
                df.select(table_name, lit(True).alias(tag))
                for tag, df in dfs_by_tag.items()
            ]
        return (
            union_all([*tagged_dfs, self.violations.select("table_name", "complaints")])
            .groupBy("table_name")
            .agg(
                F.count("built").alias("row_count"),
                F.count("complaints").alias("violations"),
                lit(self.published).alias("published"),
                F.count("stored").alias("stored_rows"),
            )
        )


class LoadValidationError(Exception):
    """Raised when the extracts violate a constraint. The warehouse is left unchanged."""

    def __init__(self, result: LoadResult):
        violations = result.violations.select(
            "table_name", explode("complaints").alias("complaint")
        )
        counts = sorted(violations.groupBy("table_name", "complaint").count().collect())
        super().__init__(
            "; ".join(
                f"{table}: {violation} in {count} row(s)"
                for table, violation, count in counts
            )
        )
        self.result = result


def validate(warehouse: Warehouse, extracts: Extracts) -> LoadResult:
    """Build the five tables without publishing them; raise :class:`LoadValidationError` on constraint violations."""
    star = build_star(extracts)
    result = LoadResult(
        warehouse, star, materialize(find_violations(star)), published=False
    )
    if not result.violations.isEmpty():
        raise LoadValidationError(result)
    return result


def reload(warehouse: Warehouse, extracts: Extracts) -> LoadResult:
    """Replace all five tables, restarting keys at 1, or raise :class:`LoadValidationError` and change nothing.

    The load is idempotent: the same extracts always produce the same tables, so rerun it to recover from a failure.
    """
    result = validate(warehouse, extracts)
    warehouse.replace(result.built)
    return replace(result, published=True)


def refresh(warehouse: Warehouse, csv_dir: str) -> LoadResult:
    """Run :func:`reload` on the seven CSV extracts in a directory. Fails before writing if a file is missing."""
    return reload(warehouse, read_csv_extracts(warehouse.spark, csv_dir))
