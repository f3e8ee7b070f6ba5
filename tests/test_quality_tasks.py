"""Tests that key constraint checks scale by adding partitions rather than increasing partition size."""

from pyspark.sql.functions import spark_partition_id

from arrears.jobs.quality import check_foreign_key, check_unique
from tests.frames import collect_row_set, collect_rows
from tests.made_up import make_certificate, natures, scores, statuses


def max_partition_rows(df) -> int:
    return max(
        count for _, count in collect_rows(df.groupBy(spark_partition_id()).count())
    )


def test_uniqueness_check_bounds_partition_size(spark, configure, extracts_dir):
    configure({"spark.arrears.taskRows": "100", "spark.arrears.hotKeyRows": "100"})
    unskewed_rows = [(n, 0.5) for n in range(1000)]
    hot_rows = [(-1, score) for score in (0.0, -0.0, None, 0.5)]
    duplicates_df = check_unique(
        spark, extracts_dir(recovery_scores=scores(*unskewed_rows * 2, *hot_rows * 100))
    )
    assert collect_row_set(duplicates_df, "key_value", "row_count", "variants") == {
        (-1, 400, 3),
        *[(n, 2, 1) for n in range(1000)],
    }
    assert max_partition_rows(duplicates_df) <= 100


def test_foreign_key_check_bounds_partition_size(spark, configure, extracts_dir):
    configure(
        {
            "spark.arrears.taskRows": "100",
            "spark.arrears.hotKeyRows": "100",
            "spark.arrears.broadcastRows": "0",
        }
    )
    numcdas = [*range(1000), *range(1000), *[0, -1, None] * 300]
    input_dir = extracts_dir(
        certificates=[make_certificate(0)],
        recovery_scores=scores(*[(numcda, 0.5) for numcda in numcdas]),
        debt_natures=natures("IPTU"),
        debt_statuses=statuses("Paga"),
    )
    unmatched_df = check_foreign_key(spark, input_dir)
    assert collect_row_set(unmatched_df, "missing_value", "row_count") == {
        (-1, 300),
        *[(n, 2) for n in range(1, 1000)],
    }
    assert max_partition_rows(unmatched_df) <= 100
