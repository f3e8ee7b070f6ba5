"""Compare the stored warehouse with a new full extract, and merge the changes while preserving surrogate keys.

Surrogate keys restart with every build, so the two sides are compared by natural key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count_if,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, StructType

from arrears.functions.numbers import MONEY, money_sum
from arrears.operators.frames import partitions_for, union_all
from arrears.operators.joins import lookup_join, null_safe_join
from arrears.operators.ranking import number_rows
from arrears.operators.skew import HotKeys, find_hot_keys
from arrears.session import map_concurrently, run_concurrently
from arrears.sources.extracts import Extracts
from arrears.sources.scratch import COMPACT_PARQUET_OPTIONS, materialize
from arrears.warehouse.append import extend_calendar
from arrears.warehouse.dimensions import get_certificate_dates, build_debtor_dimension
from arrears.warehouse.facts import (
    DimensionKeys,
    build_facts,
    build_star,
    assign_fact_ids,
)
from arrears.warehouse.schema import (
    DEBTOR,
    FACT,
    NATURE,
    STATUS,
    TABLES,
    StarSchema,
    Table,
)
from arrears.warehouse.store import Warehouse

# Dimensions whose surrogate keys are assigned sequentially, and so are not stable across builds.
_SEQUENTIAL_KEY_DIMENSIONS = (DEBTOR, NATURE, STATUS)


def reload_changes(warehouse: Warehouse, extracts: Extracts) -> DataFrame:
    """Return what a full reload would add, remove and change, with one row per table and differing natural key.

    ``changed_columns`` lists the columns whose sets of values differ. It is empty if only the row count or the
    combination of values differs. The warehouse is not modified.
    """
    stored = warehouse.read()
    built = build_star(extracts)
    return union_all(
        map_concurrently(
            warehouse.spark,
            lambda table: _summarize_changes(table, stored, built),
            TABLES,
        )
    )


def merge_extracts(warehouse: Warehouse, extracts: Extracts) -> None:
    """Merge a new full extract into the warehouse, including deletions. Constraints are not checked.

    Dimensions are upserted (SCD type 1): members keep their keys, and those missing from the extract are retained.
    A certificate number's facts are replaced, with new ids, only if they differ. Each table is updated in one step,
    facts last, so an interrupted merge can be retried, and rerunning a completed one writes nothing.
    """
    stored = warehouse.read()
    if not warehouse.is_loaded():
        warehouse.replace(build_star(extracts))
        return
    keys = DimensionKeys.assign(extracts)
    built = zip(
        _SEQUENTIAL_KEY_DIMENSIONS,
        (build_debtor_dimension(extracts, keys.debtor), keys.nature, keys.status),
    )
    merged_dims = map_concurrently(
        warehouse.spark, lambda pair: _merge_dimension(*pair, stored), built
    )
    merged_keys = DimensionKeys(*[df.filter("is_listed") for df in merged_dims])
    facts, dates = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            build_facts(extracts["certificates"], extracts, merged_keys),
            COMPACT_PARQUET_OPTIONS,
        ),
        lambda: materialize(get_certificate_dates(extracts["certificates"]).distinct()),
    )
    flagged = _marked(FACT, stored.fact, facts.drop("balance_overflows"))
    merged_facts = materialize(
        flagged.filter(col("is_new") == col("differs")).drop("differs", "is_shared"),
        COMPACT_PARQUET_OPTIONS,
    )

    map_concurrently(
        warehouse.spark,
        lambda pair: _write_dimension(warehouse, *pair),
        zip(_SEQUENTIAL_KEY_DIMENSIONS, merged_dims),
    )
    extend_calendar(warehouse, dates)
    _write_facts(warehouse, stored.fact, merged_facts)
    warehouse.update_catalog()


def _comparison_columns(table: Table) -> dict[str, Column]:
    """Return all columns except the primary and natural keys. Adding zero normalizes -0.0 to 0.0 in doubles."""
    return {
        field.name: (
            col(field.name) + 0.0 if field.dataType == DoubleType() else col(field.name)
        )
        for field in StructType.fromDDL(table.columns)
        if field.name not in (table.primary_key, table.natural_key)
    }


def _find_table_hot_keys(table: Table, df: DataFrame) -> HotKeys:
    return (
        find_hot_keys(df, table.natural_key)
        if table is FACT
        else HotKeys(table.natural_key)
    )


def _marked(table: Table, old: DataFrame, new: DataFrame) -> DataFrame:
    """Union both sides, adding ``is_new`` per row and the ``differs`` and ``is_shared`` flags per natural key.

    A single shuffle co-locates each key's rows. The few hot keys use aggregations instead of window functions.
    """
    key, is_new = table.natural_key, col("is_new")
    combined = union_all(
        [old.withColumn("is_new", lit(False)), new.withColumn("is_new", lit(True))]
    )
    row_cols = [key, *_comparison_columns(table).values()]
    hot_keys = _find_table_hot_keys(table, combined)
    count_aggs = {"old_rows": count_if(~is_new), "new_rows": count_if(is_new)}
    flag_aggs = {
        "differs": F.max(col("old_rows") != col("new_rows")),
        "has_old": F.max(col("old_rows") > 0),
        "has_new": F.max(col("new_rows") > 0),
    }

    flagged = combined.filter(~hot_keys.matches()).repartition(
        partitions_for(combined), key
    )
    for group_cols, aggs in ((row_cols, count_aggs), ([key], flag_aggs)):
        flagged = flagged.withColumns(
            {
                name: agg.over(Window.partitionBy(*group_cols))
                for name, agg in aggs.items()
            }
        )
    if hot_keys:
        hot_rows = hot_key_flags = combined.filter(hot_keys.matches())
        for group_cols, aggs in ((row_cols, count_aggs), ([key], flag_aggs)):
            hot_key_flags = hot_key_flags.groupBy(*group_cols).agg(
                *[agg.alias(name) for name, agg in aggs.items()]
            )
        flagged = union_all(
            [flagged, null_safe_join(hot_rows, broadcast(hot_key_flags), key)]
        )
    return flagged.select(
        *combined.columns,
        "differs",
        (col("has_old") & col("has_new")).alias("is_shared"),
    )


def _remap_surrogate_keys(stored: StarSchema, built: StarSchema) -> DataFrame:
    """Remap the stored facts' foreign keys to a new build's keys. Members missing from it get negative keys."""

    def build_key_mapping(table: Table) -> DataFrame:
        surrogate_key = table.primary_key
        natural_key = table.natural_key
        built_keys = built.rows_of(table).select(
            natural_key, col(surrogate_key).alias("built_key")
        )
        members = null_safe_join(stored.rows_of(table), built_keys, natural_key, "left")
        return materialize(
            members.select(
                surrogate_key,
                coalesce("built_key", -col(surrogate_key)).alias("built_key"),
            ),
            COMPACT_PARQUET_OPTIONS,
        )

    facts = stored.fact
    for table, key_mapping in zip(
        _SEQUENTIAL_KEY_DIMENSIONS,
        map_concurrently(
            facts.sparkSession, build_key_mapping, _SEQUENTIAL_KEY_DIMENSIONS
        ),
    ):
        facts = lookup_join(
            facts, key_mapping, table.primary_key, FACT.primary_key, "left"
        )
        facts = facts.withColumn(table.primary_key, col("built_key")).drop("built_key")
    return materialize(facts.drop(FACT.primary_key), COMPACT_PARQUET_OPTIONS)


def _summarize_changes(
    table: Table, stored: StarSchema, built: StarSchema
) -> DataFrame:
    """Summarize changes per natural key. Values are compared only for keys on both sides; others are just counted."""
    key = table.natural_key
    compare_cols = _comparison_columns(table)
    is_new = col("is_new")
    old = (
        _remap_surrogate_keys(stored, built) if table is FACT else stored.rows_of(table)
    )
    balance = col("valor_saldo") if table is FACT else lit(None).cast(MONEY)
    shared_values = [
        when(col("is_shared"), value).alias(name)
        for name, value in compare_cols.items()
    ]
    diff_df = _marked(table, old, table.conform(built.rows_of(table))).filter("differs")
    diff_df = materialize(
        diff_df.select(
            key, "is_new", "is_shared", balance.alias("balance"), *shared_values
        ),
        COMPACT_PARQUET_OPTIONS,
    )

    changed = diff_df.filter("is_shared")
    num_partitions = partitions_for(diff_df)
    if not _find_table_hot_keys(table, changed):
        changed = changed.repartition(num_partitions, key)
    cells = [
        struct(lit(name).alias("column"), col(name).cast("string").alias("value"))
        for name in compare_cols
    ]
    by_value = changed.select(key, "is_new", inline(array(*cells))).groupBy(
        key, "column", "value"
    )
    unmatched_values = by_value.agg(
        (F.min(is_new) == F.max(is_new)).alias("on_one_side")
    ).filter("on_one_side")
    # A bitmask with one bit per column keeps the aggregation buffer fixed-width, which avoids a sort-based aggregate.
    column_masks = {name: 1 << i for i, name in enumerate(sorted(compare_cols))}
    bit = coalesce(
        *[when(col("column") == name, mask) for name, mask in column_masks.items()]
    )

    side_filters = {"old": ~is_new, "new": is_new}
    by_key = (
        union_all([diff_df, unmatched_values.select(key, bit.alias("bit"))])
        .repartition(num_partitions, key)
        .groupBy(key)
    )
    totals = by_key.agg(
        *[
            count_if(is_side).alias(f"{side}_rows")
            for side, is_side in side_filters.items()
        ],
        *[
            money_sum(when(is_side, col("balance"))).alias(f"{side}_saldo")
            for side, is_side in side_filters.items()
        ],
        bit_or("bit").alias("bits"),
    )
    changed_cols = [
        when(col("bits").bitwiseAND(mask) != 0, name)
        for name, mask in column_masks.items()
    ]
    change_type = (
        when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "removed")
        .otherwise("changed")
    )
    return totals.select(
        lit(table.name).alias("table_name"),
        col(key).cast("bigint").alias("natural_key"),
        change_type.alias("change_type"),
        "old_rows",
        "new_rows",
        "old_saldo",
        "new_saldo",
        when(change_type == "changed", concat_ws(",", *changed_cols)).alias(
            "changed_columns"
        ),
    )


def _get_max_key(table: Table, df: DataFrame) -> int:
    return df.agg(F.max(table.primary_key)).first()[0] or 0


def _merge_dimension(table: Table, built: DataFrame, star: StarSchema) -> DataFrame:
    """Return the merged dimension with ``is_listed`` (in the new build), ``is_added`` and ``is_updated`` flags."""
    stored = star.rows_of(table)
    surrogate_key = table.primary_key
    natural_key = table.natural_key
    old, new = (
        table.conform(df).select(struct(*stored.columns).alias(side))
        for side, df in (("old", stored), ("new", built))
    )
    old_row, new_row = col("old"), col("new")
    has_changed = ~old_row.dropFields(surrogate_key).eqNullSafe(
        new_row.dropFields(surrogate_key)
    )
    members = old.join(
        new, old_row[natural_key].eqNullSafe(new_row[natural_key]), "full"
    ).select(
        old_row[surrogate_key].alias(surrogate_key),
        new_row[surrogate_key].alias("built_key"),
        *[
            coalesce(new_row, old_row)[name].alias(name)
            for name in (natural_key, *_comparison_columns(table))
        ],
        new_row.isNotNull().alias("is_listed"),
        old_row.isNull().alias("is_added"),
        (old_row.isNotNull() & new_row.isNotNull() & has_changed).alias("is_updated"),
    )
    members = materialize(members, COMPACT_PARQUET_OPTIONS)
    added = members.filter("is_added").drop(surrogate_key)
    added = number_rows(
        added,
        ["built_key"],
        surrogate_key,
        _get_max_key(table, stored),
        drop=["built_key"],
    )
    merged = union_all([members.filter("NOT is_added").drop("built_key"), added])
    return merged.withColumn(
        surrogate_key, col(surrogate_key).cast(stored.schema[surrogate_key].dataType)
    )


def _write_dimension(warehouse: Warehouse, table: Table, members: DataFrame) -> None:
    if not members.filter("is_updated").isEmpty():
        warehouse.table(table).supersede(members)
    elif not members.filter("is_added").isEmpty():
        warehouse.table(table).append(members.filter("is_added"))


def _write_facts(
    warehouse: Warehouse, stored: DataFrame, merged_facts: DataFrame
) -> None:
    unchanged = merged_facts.filter("NOT is_new")
    new = merged_facts.filter("is_new").drop(FACT.primary_key, "is_new")
    inserted = assign_fact_ids(new, after=_get_max_key(FACT, stored))
    if unchanged.count() < stored.count():
        warehouse.table(FACT).supersede(union_all([unchanged, inserted]))
    elif not inserted.isEmpty():
        warehouse.table(FACT).append(inserted)
