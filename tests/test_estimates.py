"""Check that each estimate is within its documented error bound of the exact result."""

from pyspark.sql.functions import col, when

from arrears.jobs import debtors
from arrears.plans.estimates import find_heavy_hitter_debtors
from tests.brute_force import group_by_key
from tests.comparison import fetch
from tests.frames import collect_row_set, collect_rows
from tests.made_up import natures


def percentile_rank_bounds(percentile: int, size: int) -> tuple[int, int]:
    """Return the ranks half a percentile below and above ``percentile``, rounded down and up respectively."""
    return (2 * percentile - 1) * size // 200, min(
        size, -(-(2 * percentile + 1) * size // 200)
    )


def test_approx_distinct_debtors_is_within_error_bound(spark, data_dir):
    sql = """
        SELECT grouping(idnaturezadivida, anoinscricao), idnaturezadivida, anoinscricao,
               count(DISTINCT numcda), count(DISTINCT idpessoa)
        FROM liability GROUP BY ROLLUP (idnaturezadivida, anoinscricao) HAVING count(*) > 0
    """
    exact = {row[:4]: row[4] for row in fetch(data_dir, sql)}
    estimates = {
        row[:4]: row[4]
        for row in collect_row_set(debtors.approx_distinct_debtors(spark, data_dir))
    }
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[group] - count) <= max(2, 0.05 * count)
        for group, count in exact.items()
    )


def test_heavy_hitter_debtors_match_exact_counts(spark, data_dir):
    sql = """
        SELECT idpessoa, count(*) AS links, sum(count(*)) OVER () AS total
        FROM debtor_links WHERE idpessoa NOT NULL GROUP BY idpessoa QUALIFY links * 500 >= total
    """
    assert collect_row_set(debtors.approx_heavy_debtors(spark, data_dir)) == set(
        fetch(data_dir, sql)
    )


def test_heavy_hitter_threshold_is_inclusive(spark):
    person_id = when(col("id") < 10, -1).when(col("id") < 19, -2).otherwise(col("id"))
    assert collect_rows(
        find_heavy_hitter_debtors(spark.range(5000).select(person_id.alias("idpessoa")))
    ) == [(-1, 10, 5000)]
