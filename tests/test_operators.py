"""Tests that skew-aware operators return the same results as their plain, single-task equivalents."""

import random
from itertools import combinations, permutations, product

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from arrears.operators.joins import KeyFilter, lookup_join, null_safe_join, salted_join
from arrears.operators.pairs import with_partners
from arrears.operators.ranking import keep_first, number_rows
from arrears.operators.similarity import one_edit_pairs
from arrears.operators.skew import find_hot_keys
from arrears.operators.windows import GroupWindows, over_groups, over_large_groups
from tests.brute_force import edit_distance
from tests.comparison import assert_same_rows
from tests.frames import make_df, collect_row_set, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_skewed_df(spark, size: int, *hot_keys: int | None, position: str = "position"):
    """Build a DataFrame in which each entry in `hot_keys` accounts for about a third of the rows."""
    rng = random.Random(size)
    keys = [
        rng.choice([*hot_keys, *[rng.randrange(10, 200)] * (3 - len(hot_keys))])
        for _ in range(size)
    ]
    return make_df(
        spark,
        f"key bigint, {position} bigint",
        list(zip(keys, rng.sample(range(size), size))),
    )


def max_partition_share(df) -> float:
    sizes = [size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


def test_find_hot_keys_returns_only_skewed_keys_including_null(spark):
    assert set(find_hot_keys(make_skewed_df(spark, 900, 1, None), "key").slices) == {
        1,
        None,
    }
    assert not find_hot_keys(make_skewed_df(spark, 900), "key")
    assert not find_hot_keys(make_skewed_df(spark, 0), "key")


@pytest.mark.parametrize(
    ("how", "null_safe"), list(product(["inner", "left"], [False, True]))
)
def test_salted_join_matches_unsalted_join(spark, how, null_safe):
    left = make_skewed_df(spark, 300, 1, None)
    right = make_skewed_df(spark, 60, 1, 15, position="other")
    left_hot = find_hot_keys(left, "key").spread("position")
    right_hot = find_hot_keys(right, "key").spread("other")
    assert left_hot and right_hot
    salted_df = salted_join(
        left,
        right,
        "key",
        how,
        left_hot=left_hot,
        right_hot=right_hot,
        null_safe=null_safe,
    )
    assert_same_rows(
        salted_df,
        (
            null_safe_join(left, right, "key", how)
            if null_safe
            else left.join(right, "key", how)
        ),
    )


def test_lookup_join_salts_hot_key_when_too_large_to_broadcast(spark):
    left = make_skewed_df(spark, 6000, 1, 1)
    right = spark.range(200).toDF("key")
    assert max_partition_share(left.join(right, "key")) > 0.6
    assert (
        max_partition_share(lookup_join(left, right, "key", spread_by="position")) < 0.3
    )


def test_key_filter_applies_only_when_keys_can_be_broadcast(spark):
    table = make_df(spark, "key bigint", [(1,), (2,), (None,)])
    keys = make_df(spark, "key bigint", [(1,), (1,), (None,)])
    assert KeyFilter(keys, "key").narrow(table).count() == 3
    spark.conf.set("spark.arrears.broadcastRows", "3")
    assert collect_row_set(KeyFilter(keys, "key").narrow(table)) == {(1,), (None,)}


def test_keep_first_returns_entire_first_row_per_key(spark):
    table = make_df(
        spark,
        "key int, position int, name string",
        [(1, 2, "later"), (1, 1, None), (None, 3, "keyless")],
    )
    assert collect_row_set(keep_first(table, ["key"], ["position"])) == {
        (1, 1, None),
        (None, 3, "keyless"),
    }


@pytest.mark.parametrize("size", [0, 3, 1000])
def test_row_numbers_are_consecutive_and_ordered(spark, size):
    numbered_df = number_rows(
        make_skewed_df(spark, size).repartition(5),
        [desc("position")],
        "number",
        after=2**40,
    )
    assert collect_row_set(numbered_df, "position", "number") == {
        (position, 2**40 + size - position) for position in range(size)
    }


def every_window_function(table, windows):
    table = windows.sums(
        table, running={"so_far": col("position")}, total={"size": lit(1)}
    )
    table = windows.previous(table, "before", "position")
    # Filter out entire slices so the next window function has to look beyond the adjacent slice.
    filtered_df = table.filter(~col("position").between(50, 850))
    return windows.following(
        windows.numbered(filtered_df, "place"), "after", "position", "so_far"
    )


def test_sliced_windows_match_plain_windows(spark):
    table = make_skewed_df(spark, 900, 1, None)
    expected = collect_row_set(
        every_window_function(table, GroupWindows(["key"], ["position"]))
    )
    assert (
        collect_row_set(
            over_large_groups(table, ["key"], ["position"], every_window_function)
        )
        == expected
    )
    assert (
        collect_row_set(
            over_groups(
                table, find_hot_keys(table, "key"), ["position"], every_window_function
            )
        )
        == expected
    )


def test_global_window_is_distributed_across_partitions(spark):
    numbered_df = over_large_groups(
        make_skewed_df(spark, 4000),
        [],
        ["position"],
        lambda df, windows: windows.numbered(df, "n"),
    )
    assert (
        max_partition_share(numbered_df.filter(col("n") == col("position") + 1)) < 0.2
    )


def test_large_group_generates_all_pairs_across_partitions(spark):
    members_df = make_df(
        spark,
        "team int, member int",
        [(1, member) for member in range(100)] + [(2, 1), (2, 2), (3, 1)],
    )
    pairs_df = with_partners(members_df, members_df, "team", "member")
    assert collect_row_set(pairs_df) == {
        (1, *pair) for pair in permutations(range(100), 2)
    } | {(2, 1, 2), (2, 2, 1)}
    assert max_partition_share(pairs_df) < 0.3


def test_one_edit_pairs_matches_brute_force(spark):
    rng = random.Random(2)
    texts = sorted(
        {"".join(rng.choices("aé😀", k=rng.randrange(1, 8))) for _ in range(400)}
    )
    expected = {
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(texts), 2)
        if edit_distance(x, y) == 1
    }
    assert (
        collect_row_set(
            one_edit_pairs(
                make_df(spark, "id bigint, text string", list(enumerate(texts)))
            )
        )
        == expected
    )


def test_one_edit_pairs_detects_edits_anywhere_in_long_text(spark):
    text = "".join(random.Random(3).choices("abc", k=20_000))
    variants = [
        text,
        "x" + text,
        text[:-1],
        text[:10_000] + "y" + text[10_001:],
        text[:-2] + "zz",
    ]
    pairs_df = one_edit_pairs(
        make_df(spark, "id bigint, text string", list(enumerate(variants)))
    )
    assert collect_row_set(pairs_df) == {(0, 1), (0, 2), (0, 3)}
