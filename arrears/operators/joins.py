"""Equi-joins with optional null-safe matching, hot key salting, and broadcasting based on row counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from arrears.operators.skew import HotKeys, find_hot_keys
from arrears.settings import BROADCAST_ROWS, SHUFFLE_PARTITIONS
from arrears.sources.scratch import materialize


def _join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on columns of the same name using null-safe equality. Each join key appears once in the result."""
    aliases = {name: f"_right_{name}" for name in _join_keys(on)}
    condition = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    left_hot: HotKeys | None = None,
    right_hot: HotKeys | None = None,
    null_safe: bool = False,
    fans_out: bool = False,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys to distribute their rows across tasks.

    A key's rows are salted on the side where it is hot and replicated for each salt value on the other side.
    A key that is hot on both sides gets one salt per side, so each pair of rows still matches exactly once.
    Without hot keys this is a plain join and reuses any existing partitioning.

    In a left join, every left row with a key in ``right_hot`` must have a match. This holds when that column
    is the only join key and the hot keys were detected in ``right``.

    Set ``fans_out`` if hot keys produce far more output rows than input rows. The salted rows are then
    repartitioned across all tasks, even where Spark would coalesce such a small input.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is 'inner' or 'left', not {how!r}.")
    join_keys = _join_keys(on)
    if left_hot:
        left = left.withColumn("_left_slice", left_hot.own_slice())
        right = right.withColumn("_left_slice", left_hot.every_slice())
        join_keys.append("_left_slice")
    if right_hot:
        left = left.withColumn("_right_slice", right_hot.every_slice())
        right = right.withColumns(
            {"_right_slice": right_hot.own_slice(), "_matched": lit(True)}
        )
        join_keys.append("_right_slice")
    if fans_out and (left_hot or right_hot):
        left = left.repartition(SHUFFLE_PARTITIONS.of(left.sparkSession), *join_keys)
    joined_df = (
        null_safe_join(left, right, join_keys, how)
        if null_safe
        else left.join(right, join_keys, how)
    )
    if right_hot and how == "left":
        joined_df = joined_df.filter(col("_matched").isNotNull() | ~right_hot.matches())
    return joined_df.drop("_left_slice", "_right_slice", "_matched")


def fits_broadcast(stored: DataFrame) -> bool:
    """Whether a narrow, stored table has few enough rows to be copied to every executor."""
    return stored.count() <= BROADCAST_ROWS.of(stored.sparkSession)


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count allows it. Larger tables are shuffled as usual."""
    return broadcast(stored) if fits_broadcast(stored) else stored


def shuffle_if_large(df: DataFrame, stored: DataFrame) -> DataFrame:
    """Hint a sort-merge join for ``df`` if its source table ``stored`` exceeds the broadcast row limit.

    Spark would otherwise broadcast a large table that compresses well.
    """
    return df if fits_broadcast(stored) else df.hint("merge")


def lookup_join(
    df: DataFrame,
    stored: DataFrame,
    on: str | Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform a null-safe join from a possibly skewed DataFrame to a materialized, usually small lookup table.

    The lookup table is broadcast if its row count allows. Otherwise ``df`` is checked for hot values of the first
    join key, which are salted by the ``spread_by`` column.
    """
    if fits_broadcast(stored):
        return null_safe_join(df, broadcast(stored), on, how)
    hot_keys = find_hot_keys(df, _join_keys(on)[0]).spread(spread_by)
    return salted_join(
        df, stored.hint("merge"), on, how, left_hot=hot_keys, null_safe=True
    )


def bloom_prefilter(
    dfs: Sequence[DataFrame], stored: DataFrame, column: str
) -> list[DataFrame]:
    """Apply a Bloom filter of the keys in ``stored`` to each materialized DataFrame with over twice its row count.

    The filter is small enough to broadcast regardless of the number of keys. It drops most non-matching rows and
    has no false negatives. The subsequent join must remove the false positives.
    """
    num_keys = stored.count()
    max_words = BROADCAST_ROWS.of(stored.sparkSession)
    filter_flags = [df.count() > 2 * num_keys for df in dfs]
    if not (num_keys and max_words and any(filter_flags)):
        return list(dfs)
    key_hash = xxhash64(col(column).cast("bigint"))
    word_index = pmod(shiftright(key_hash, 6), lit(min(num_keys, max_words)))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitset = broadcast(
        materialize(
            stored.groupBy(word_index.alias("_place")).agg(
                bit_or(bit_mask).alias("_word")
            )
        )
    )
    is_set = (word_index == col("_place")) & (col("_word").bitwiseAND(bit_mask) != 0)
    return [
        df.join(bitset, is_set, "left_semi") if use_filter else df
        for df, use_filter in zip(dfs, filter_flags)
    ]


class KeyFilter:
    """A broadcast semi-join prefilter that avoids fully shuffling a large table joined to a small materialized one.

    If the keys are few enough to broadcast, :meth:`narrow` drops the rows that cannot match. Otherwise it keeps every
    row. In both cases the subsequent join does the exact matching. The key must be an integer column.
    """

    def __init__(self, stored: DataFrame, column: str):
        # Coalesce null to 0 so null keys match while keeping Spark's fast path for a single integer join key.
        self._key = coalesce(column, lit(0))
        self._wanted = (
            broadcast(stored.select(self._key.alias("_wanted")))
            if fits_broadcast(stored)
            else None
        )

    def __bool__(self) -> bool:
        """Return whether the filter is active, which requires the keys to fit in a broadcast."""
        return self._wanted is not None

    def narrow(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self._wanted is None
            else df.join(self._wanted, self._key == col("_wanted"), "left_semi")
        )
