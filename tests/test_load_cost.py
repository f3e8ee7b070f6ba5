"""Tests that a load shuffles only the rows it needs."""

from arrears.operators import skew
from arrears.sources.extracts import Extracts
from arrears.warehouse.facts import Attachments
from tests.frames import collect_row_set
from tests.made_up import make_certificate, links, scores


def test_small_certificate_extract_prefilters_scores_and_links(spark, extracts_dir):
    input_dir = extracts_dir(
        certificates=[make_certificate(numcda) for numcda in [None, *range(-10, 10)]],
        recovery_scores=scores(*[(numcda, 0.5) for numcda in range(-500, 500)]),
        debtor_links=links(*[(numcda, 1) for numcda in range(-500, 500)]),
    )
    extracts = Extracts.from_parquet(spark, input_dir)
    attachments = Attachments.of(extracts, extracts["certificates"])
    for df in (attachments.scores, attachments.links):
        retained_keys = collect_row_set(df, "numcda")
        assert (
            retained_keys >= {(numcda,) for numcda in range(-10, 10)}
            and len(retained_keys) < 100
        )


def test_detects_smallest_hot_product_without_counting_every_key(
    spark, configure, calls_of
):
    configure({"spark.arrears.taskRows": "100"})
    df = spark.range(5000).selectExpr("if(id < 35, 0, id) AS key")
    candidate_dfs = calls_of(skew, "_without_rare_keys")
    assert {
        key
        for hot_keys in skew.find_hot_products(df, [df, df], "key")
        for key in hot_keys.slices
    } == {0}
    assert candidate_dfs[0].count() == 3 * 35
