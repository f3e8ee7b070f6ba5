"""Tests for full and incremental warehouse loads. All names and tax numbers are synthetic."""

import json
from dataclasses import replace

import pytest
from arrears.plans.publish import load_and_publish
from arrears.sources.batch_tables import BatchTable
from arrears.sources.csv_extracts import ExtractError
from arrears.sources.extracts import Extracts
from arrears.warehouse.append import AppendValidationError, append_new_certificates
from arrears.warehouse.changes import merge_extracts, reload_changes
from arrears.warehouse.database import Database, configured_database
from arrears.warehouse.refresh import LoadValidationError, refresh
from arrears.warehouse.schema import FACT, TABLES
from arrears.warehouse.store import IncompleteLoadError, Warehouse
from tests.frames import collect_row_set, collect_rows
from tests.made_up import (
    make_certificate,
    company,
    individual,
    links,
    natures,
    scores,
    statuses,
    update,
    write_csv_extracts,
)

TABLE_ROWS = {
    "certificates": [
        make_certificate(
            20,
            100.0,
            datcadastramento="2020-02-28 18:00:00",
            datsituacao="2020-03-01 06:00:00",
        ),
        make_certificate(10, -0.004, idnaturezadivida=2, datcadastramento="sem data"),
        make_certificate(30, None, idnaturezadivida=99, anoinscricao=2021),
    ],
    "recovery_scores": scores((20, 0.5), (20, 0.25)),
    "debtor_links": links((20, 8), (20, 7), (30, 6)),
    "individuals": [
        individual(7, ' Inês "Nê",\nda Luz\\', 123),
        individual(8, "Sem CPF"),
        individual(9, "Unlinked"),
    ],
    "companies": [company(8, "Also a company", 456)],
    "debt_natures": natures("IPTU", None),
    "debt_statuses": statuses("Cobrança"),
}


def collect_tables(star) -> dict[str, set]:
    return {table.name: collect_row_set(df) for table, df in star}


@pytest.fixture(scope="module")
def csv_folder(tmp_path_factory) -> str:
    return write_csv_extracts(tmp_path_factory.mktemp("input") / "csv", **TABLE_ROWS)


@pytest.fixture(scope="module")
def star(spark, csv_folder, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    refresh(warehouse, csv_folder)
    return warehouse.read()


@pytest.fixture
def filled(spark, star, tmp_path) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.replace(star)
    return warehouse


def test_debtors_are_deduplicated_and_keyed_in_first_link_order(star):
    assert collect_row_set(star.debtor) == {
        (1, 8, "Sem CPF", None, "PJ"),
        (2, 7, ' Inês "Nê",\nda Luz\\', "123", "PF"),
        (3, 6, "Não Identificado", None, "PJ"),
    }


def test_facts_join_scores_and_links_in_file_order(star):
    assert sorted(collect_rows(star.fact)) == [
        (1, 20, 1, 1, 1, 20200228, 2020, 100, 0.5, 1, False),
        (2, 20, 2, 1, 1, 20200228, 2020, 100, 0.5, 1, False),
        (3, 20, 1, 1, 1, 20200228, 2020, 100, 0.25, 1, False),
        (4, 20, 2, 1, 1, 20200228, 2020, 100, 0.25, 1, False),
        (5, 10, None, 2, 1, -1, 2020, 0, None, 1, True),
        (6, 30, 3, None, 1, 20200228, 2021, None, None, 1, False),
    ]


def test_calendar_includes_end_date_regardless_of_time_of_day(star):
    assert collect_row_set(star.calendar, "id_tempo_sk") == {
        (-1,),
        (20200228,),
        (20200229,),
        (20200301,),
    }


def test_new_warehouse_has_empty_tables_with_expected_schema(spark, star, tmp_path):
    for (_, empty_df), (_, loaded_df) in zip(
        Warehouse(spark, str(tmp_path)).read(), star
    ):
        assert empty_df.dtypes == loaded_df.dtypes and empty_df.isEmpty()


def test_registered_views_can_be_queried_with_sql(spark, filled):
    filled.register_views()
    statement = "SELECT count(*) FROM fact_divida_ativa JOIN dim_devedor USING (id_devedor_sk) WHERE tipo_pessoa = 'PF'"
    assert collect_rows(spark.sql(statement)) == [(2,)]


def test_invalid_load_reports_violations_and_writes_nothing(star, filled, tmp_path):
    invalid_tables = {
        "certificates": [
            make_certificate(None, 1e16),
            make_certificate(1, anoinscricao=None),
            make_certificate(2),
        ],
        "debt_natures": natures("x" * 101, "é" * 100),
    }
    with pytest.raises(
        LoadValidationError, match="ano_inscricao is null in 1 row"
    ) as exc_info:
        load_and_publish(
            filled,
            write_csv_extracts(tmp_path / "bad", **invalid_tables),
            str(tmp_path / "reports"),
        )

    result = exc_info.value.result
    assert sorted(collect_rows(result.violations.drop("record"))) == [
        ("dim_divida_natureza", 1, ["nome_natureza is longer than 100"]),
        ("fact_divida_ativa", 1, ["num_cda_nk is null", "valor_saldo overflows"]),
        ("fact_divida_ativa", 2, ["ano_inscricao is null"]),
    ]
    assert ("fact_divida_ativa", 3, 2, False, 6) in collect_rows(result.summary())
    assert collect_tables(filled.read()) == collect_tables(star)
    assert not (tmp_path / "reports").exists()


def test_missing_file_fails_before_any_write(spark, tmp_path):
    (tmp_path / "certificates.csv").write_text("numcda\n")
    with pytest.raises(ExtractError, match="companies.csv"):
        refresh(Warehouse(spark, str(tmp_path / "warehouse")), str(tmp_path))
    assert not (tmp_path / "warehouse").exists()


def test_full_refresh_replaces_all_existing_data(star, filled, tmp_path):
    filled.table(FACT).append(star.fact)
    refresh(
        filled,
        write_csv_extracts(tmp_path / "next", certificates=[make_certificate(77)]),
    )
    assert collect_rows(filled.read().fact, "id_divida_ativa", "num_cda_nk") == [
        (1, 77)
    ]
    assert filled.read().debtor.isEmpty()


def test_load_does_not_overwrite_unrelated_files(star, filled, tmp_path):
    notes_file = tmp_path / "warehouse" / "dim_tempo" / "notes.txt"
    notes_file.write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        filled.replace(star)
    assert notes_file.exists() and collect_tables(filled.read()) == collect_tables(star)


def test_incomplete_load_is_detected_and_recovers_on_rerun(
    star, filled, csv_folder, monkeypatch
):
    original_write = BatchTable.write

    def fail_on_fact_write(table, df, batch_id):
        if table.path.endswith(FACT.name):
            raise OSError("stopped")
        return original_write(table, df, batch_id)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(BatchTable, "write", fail_on_fact_write)
        refresh(filled, csv_folder)
    with pytest.raises(IncompleteLoadError):
        filled.read()
    refresh(filled, csv_folder)
    assert collect_tables(filled.read()) == collect_tables(star)


def test_append_rejects_new_debtor_with_name_over_max_length(
    spark, star, filled, extracts_dir
):
    input_dir = extracts_dir(
        certificate_updates=[update(1, 40, "2025-01-01")],
        debtor_links=links((40, 5)),
        individuals=[individual(5, "x" * 256)],
    )
    with pytest.raises(AppendValidationError, match="nome is longer than 255"):
        append_new_certificates(filled, Extracts.from_parquet(spark, input_dir))
    assert collect_tables(filled.read()) == collect_tables(star)


def test_database_load_is_idempotent(spark, star):
    with configured_database(spark) as database:
        for _ in range(2):
            database.replace(star)
        assert collect_tables(database.read()) == collect_tables(star)


def test_database_load_retries_after_duplicate_insert(spark, star, monkeypatch):
    original_insert = Database._insert
    duplicate_inserts = []

    def duplicate_first_fact_insert(database, table, df):
        if table is FACT and not duplicate_inserts:
            duplicate_inserts.append(original_insert(database, table, df))
        original_insert(database, table, df)

    monkeypatch.setattr(Database, "_insert", duplicate_first_fact_insert)
    with configured_database(spark) as database:
        database.replace(star)
        assert duplicate_inserts and collect_tables(database.read()) == collect_tables(
            star
        )


def test_appends_and_reloads_are_visible_to_another_session_via_catalog(
    spark, star, filled, extracts_dir
):
    reader = spark.newSession()
    updates = [
        update(1, 40, "2020-03-05"),
        update(2, 41, "2020-03-05", anoinscricao=None),
    ]
    filled.add_to_catalog("debt")
    assert reader.table("debt.fact_divida_ativa").dtypes == star.fact.dtypes
    assert reader.table("debt.fact_divida_ativa").count() == 6

    extracts = Extracts.from_parquet(spark, extracts_dir(certificate_updates=updates))
    append_new_certificates(Warehouse(spark, filled.location), extracts)
    assert (
        reader.table("debt.fact_divida_ativa").count(),
        filled.quarantine().read().count(),
    ) == (7, 1)
    filled.replace(star)
    assert (
        reader.table("debt.fact_divida_ativa").count(),
        filled.quarantine().read().count(),
    ) == (6, 0)


def test_merge_applies_changes_idempotently_without_rekeying_unchanged_rows(
    spark, filled, extracts_dir
):
    unchanged_row = TABLE_ROWS["certificates"][0]
    updated_tables = {
        "certificates": [
            make_certificate(40, 7.0),
            unchanged_row,
            make_certificate(30, 5.0, idnaturezadivida=99),
        ],
        "debtor_links": links((40, 9), (20, 7), (20, 8), (30, 6)),
        "debt_natures": natures("IPTU", "Named now")[::-1],
    }
    extracts = Extracts.from_parquet(spark, extracts_dir(**TABLE_ROWS | updated_tables))
    assert collect_row_set(reload_changes(filled, extracts)) == {
        ("dim_devedor", 9, "added", 0, 1, None, None, None),
        ("dim_divida_natureza", 2, "changed", 1, 1, None, None, "nome_natureza"),
        ("fact_divida_ativa", 10, "removed", 1, 0, 0, None, None),
        (
            "fact_divida_ativa",
            30,
            "changed",
            1,
            1,
            None,
            5,
            "ano_inscricao,valor_saldo",
        ),
        ("fact_divida_ativa", 40, "added", 0, 1, None, 7, None),
    }

    merge_extracts(filled, extracts)
    merged = filled.read()
    batches = [filled.table(table).batches() for table in TABLES]
    unchanged_keys = {(1, 20, 1), (2, 20, 2), (3, 20, 1), (4, 20, 2)}
    assert collect_row_set(
        merged.fact, "id_divida_ativa", "num_cda_nk", "id_devedor_sk"
    ) == unchanged_keys | {(7, 40, 4), (8, 30, 3)}
    assert collect_row_set(merged.nature) == {(1, 1, "IPTU"), (2, 2, "Named now")}
    merge_extracts(filled, extracts)
    assert [filled.table(table).batches() for table in TABLES] == batches
