"""Check that a diff compares values only for rows that could have changed. All names are synthetic."""

from arrears.sources.extracts import Extracts
from arrears.warehouse import changes
from arrears.warehouse.facts import build_star
from arrears.warehouse.store import Warehouse
from tests.frames import collect_row_set, collect_rows
from tests.made_up import make_certificate, individual, links, scores


def test_materializes_values_only_for_keys_on_both_sides(
    spark, extracts_dir, tmp_path, calls_of
):
    def make_extracts(names: dict[int, str], score: float) -> Extracts:
        input_dir = extracts_dir(
            certificates=[make_certificate(10)],
            recovery_scores=scores((10, score)),
            debtor_links=links(*[(20, person) for person in names]),
            individuals=[individual(*person) for person in names.items()],
        )
        return Extracts.from_parquet(spark, input_dir)

    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace(build_star(make_extracts({1: "Gone", 2: "Before"}, 0.0)))
    materialized_dfs = calls_of(changes, "materialize")
    changes_df = changes.reload_changes(
        warehouse, make_extracts({2: "After", 3: "New"}, -0.0)
    )
    expected = {(1, "removed", None), (2, "changed", "nome"), (3, "added", None)}
    assert (
        collect_row_set(changes_df, "natural_key", "change_type", "changed_columns")
        == expected
    )
    materialized_names = {
        name
        for df in materialized_dfs
        if "nome" in df.columns
        for (name,) in collect_rows(df, "nome")
    }
    assert materialized_names == {None, "Before", "After"}
