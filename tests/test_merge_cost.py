"""Tests that a merge sorts only inserted facts and that intermediate tables stay small without being broadcast."""

import os
from urllib.parse import urlparse

from arrears.operators.joins import lookup_join
from arrears.operators.ranking import number_rows
from arrears.sources.extracts import Extracts
from arrears.warehouse import facts
from arrears.warehouse.changes import merge_extracts
from arrears.warehouse.store import Warehouse
from tests.frames import collect_row_set
from tests.made_up import make_certificate


def test_merge_assigns_surrogate_keys_only_to_inserted_facts(
    spark, extracts_dir, tmp_path, calls_of
):
    initial_extracts, updated_extracts = (
        Extracts.from_parquet(
            spark,
            extracts_dir(certificates=[make_certificate(numcda) for numcda in numcdas]),
        )
        for numcdas in ((10, 20, 30), (40, 30, 20))
    )
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace(facts.build_star(initial_extracts))
    numbered_dfs = calls_of(facts, "number_rows")
    merge_extracts(warehouse, updated_extracts)
    assert collect_row_set(warehouse.read().fact, "id_divida_ativa", "num_cda_nk") == {
        (2, 20),
        (3, 30),
        (4, 40),
    }
    assert [df.count() for df in numbered_dfs] == [1]


def test_highly_compressed_lookup_over_row_limit_is_not_broadcast(
    spark, configure, capsys
):
    configure({"spark.arrears.broadcastRows": "1000"})
    numbered_df = number_rows(spark.range(200_000), ["id"], "number")
    assert (
        sum(os.path.getsize(urlparse(uri).path) for uri in numbered_df.inputFiles())
        < 50_000
    )
    lookup_join(spark.range(10), numbered_df, "id", "id", "left").explain()
    assert "Broadcast" not in capsys.readouterr().out
