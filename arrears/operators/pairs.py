"""Generate pairs of members within groups, for results that are inherently pairwise."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, pmod, sequence

from arrears.functions.numbers import ceil_div
from arrears.operators.frames import union_all
from arrears.operators.joins import lookup_join
from arrears.settings import PAIR_BLOCK_SIZE, SHUFFLE_PARTITIONS
from arrears.sources.scratch import materialize


def unordered_pairs(members: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Return each unordered pair in a group once, as either member's row with the other as ``partner``.

    ``members`` must be materialized. For large groups, only the upper triangle of tiles is generated.
    """
    pairs = _tiled_pairs(
        members,
        members,
        group_col,
        member_col,
        col("_row_block") <= col("_partner_block"),
    )
    is_canonical = (col("_row_block") < col("_partner_block")) | (
        col(member_col) < col("partner")
    )
    return pairs.filter(is_canonical).drop("_row_block", "_partner_block")


def with_partners(
    df: DataFrame, members: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Join each row to every other member of its group, adding that member as ``partner``.

    Both DataFrames must be materialized and contain ``group_col`` and ``member_col``; ``members`` must have no
    duplicates. Each group yields the Cartesian product of its two sides, so large sides are split into blocks and
    each tile (one row block and one partner block) is a separate unit of work. No pairs are dropped.
    """
    pairs = _tiled_pairs(df, members, group_col, member_col, lit(True))
    return pairs.filter(col(member_col) != col("partner")).drop(
        "_row_block", "_partner_block"
    )


def _tiled_pairs(
    df: DataFrame,
    members: DataFrame,
    group_col: str,
    member_col: str,
    tile_filter: Column,
) -> DataFrame:
    spark = df.sparkSession
    sides = {"_row": df, "_partner": members.select(group_col, member_col)}
    tagged_df = union_all(
        side.select(group_col, lit(True).alias(name)) for name, side in sides.items()
    )
    block_counts = [
        ceil_div(count(name), PAIR_BLOCK_SIZE.of(spark)).alias(f"{name}_blocks")
        for name in sides
    ]
    large_groups = materialize(
        tagged_df.groupBy(group_col)
        .agg(*block_counts)
        .filter("_row_blocks > 1 OR _partner_blocks > 1")
    )
    tile_keys = [group_col, "_row_block", "_partner_block"]

    def assign_tiles(this_side: str, other_side: str) -> DataFrame:
        return (
            lookup_join(
                sides[this_side],
                large_groups,
                group_col,
                spread_by=member_col,
                how="left",
            )
            .fillna(1, ["_row_blocks", "_partner_blocks"])
            .filter(col(f"{other_side}_blocks") > 0)
            .withColumn(
                f"{this_side}_block", pmod(F.hash(member_col), f"{this_side}_blocks")
            )
            .withColumn(
                f"{other_side}_block",
                explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)),
            )
            .filter(tile_filter)
            .drop("_row_blocks", "_partner_blocks")
            # An explicit partition count stops Spark from coalescing tiles that are small only before the join.
            .repartition(SHUFFLE_PARTITIONS.of(spark), *tile_keys)
        )

    partners = assign_tiles("_partner", "_row").withColumnRenamed(member_col, "partner")
    return assign_tiles("_row", "_partner").join(partners.hint("merge"), tile_keys)
