"""Tests for physical plan properties that results on small datasets would not reveal."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from arrears.definitions import sql_definition
from arrears.jobs import get_job_registry
from arrears.operators.adjacency import Adjacency
from arrears.operators.joins import KeyFilter
from arrears.operators.windows import over_large_groups
from arrears.plans import debtors, recovery
from arrears.plans.bucketed_ledger import BucketedLedger
from arrears.plans.ledger import Ledger
from arrears.sources.extracts import Extracts
from arrears.warehouse.facts import FACT_ORDER, DimensionKeys, build_facts, build_star
from tests.comparison import assert_same_rows
from tests.frames import collect_rows
from tests.made_up import make_certificate, links, natures, scores, statuses


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_certificates_are_partially_deduplicated_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(Ledger.from_parquet(spark, sample_dir).outstanding)
    assert re.search(
        r"Exchange hashpartitioning\(numcda.*\n.*WindowGroupLimit .* Partial", plan
    )


@pytest.mark.parametrize(
    "name", ["portfolio_cube", "debtor_exposure", "expected_recovery"]
)
def test_jobs_avoid_expensive_operators_and_prune_unused_columns(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(get_job_registry()[name](spark, sample_dir), "formatted")
    assert not re.search(
        "Python|Cartesian|NestedLoop|SinglePartition|datsituacao|datcadastramento", plan
    )


def shuffle_keys(plan: str) -> list[str]:
    return sorted(re.findall(r"Exchange hashpartitioning\((\w+)", plan))


def test_deduplication_join_and_window_share_one_shuffle_per_table(
    spark, configure, sample_dir, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert shuffle_keys(
        plan_of(get_job_registry()["debtor_exposure"](spark, sample_dir))
    ) == ["idpessoa", "numcda", "numcda"]
    assert shuffle_keys(
        plan_of(get_job_registry()["certificate_changes"](spark, sample_dir))
    ) == ["numcda"]


def test_bucketed_ledger_avoids_shuffle_on_certificate_number(
    spark, configure, sample_dir, tmp_path, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ledger = BucketedLedger.store(
        Extracts.from_parquet(spark, sample_dir), str(tmp_path)
    )
    assert shuffle_keys(plan_of(debtors.exposure(ledger))) == ["idpessoa"]
    assert "numcda" not in shuffle_keys(plan_of(recovery.expected_recovery(ledger)))


def test_bucketed_ledger_matches_unbucketed_results(spark, data_dir, tmp_path):
    extracts = Extracts.from_parquet(spark, data_dir)
    bucketed_ledger = BucketedLedger.store(extracts, str(tmp_path))
    for analysis in (debtors.company_groups, recovery.expected_recovery):
        assert_same_rows(analysis(bucketed_ledger), analysis(Ledger(extracts)))


def test_sliced_window_shuffles_rows_once_and_aggregates_summary_separately(
    spark, plan_of
):
    plan = plan_of(
        over_large_groups(
            spark.range(100), [], ["id"], lambda df, windows: windows.numbered(df, "n")
        )
    )
    rows_plan, summary_plan = plan.split("BroadcastExchange")
    assert rows_plan.count("Exchange") == 1 and re.search(
        r"partial_sum.*\n.*FileScan", summary_plan
    )


def test_edge_traversal_shuffles_only_nodes(spark, plan_of):
    with Adjacency(
        spark.range(100).selectExpr("id % 7 AS node", "id AS target"),
        ["node"],
        "target",
    ) as edges:
        plan = plan_of(edges.follow(spark.range(5).toDF("node")))
    assert "Exchange" not in plan[: plan.index("InMemoryTableScan")]


def test_key_skewed_by_join_fanout_is_distributed_across_partitions(
    spark, extracts_dir
):
    unskewed_keys = range(2, 20_002)
    input_dir = extracts_dir(
        certificates=[
            make_certificate(numcda) for numcda in [*[1] * 200, *unskewed_keys]
        ],
        recovery_scores=scores(*[(1, 0.5)] * 100),
        debtor_links=links(*[(1, person) for person in range(100)]),
    )
    extracts = Extracts.from_parquet(spark, input_dir)
    facts_df = build_facts(
        extracts["certificates"], extracts, DimensionKeys.assign(extracts)
    )
    partition_sizes = [
        count
        for _, count in collect_rows(facts_df.groupBy(spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes)
        == facts_df.select(*FACT_ORDER).distinct().count()
        == 200 * 100 * 100 + len(unskewed_keys)
    )
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_small_batch_joins_only_referenced_debtor_keys(spark, extracts_dir, calls_of):
    tables = {
        "certificates": [make_certificate(1)],
        "debtor_links": links(*[(n // 2, n) for n in range(500)]),
    }
    extracts = Extracts.from_parquet(spark, extracts_dir(**tables))
    filtered_dfs = calls_of(KeyFilter, "narrow")
    batch_df = extracts["certificates"]
    facts_df = build_facts(
        batch_df,
        extracts,
        DimensionKeys.assign(extracts),
        KeyFilter(batch_df, "numcda"),
    )
    (keys_df,) = (df for df in filtered_dfs if "id_devedor_sk" in df.columns)
    assert (
        sorted(collect_rows(keys_df, "id_devedor_sk"))
        == sorted(collect_rows(facts_df, "id_devedor_sk"))
        == [(3,), (4,)]
    )
