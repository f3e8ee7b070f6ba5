"""Tests for file ingestion and table storage. The malformed CSV lines are synthetic."""

import csv
import random

import pytest
from pyspark.sql.functions import rand

from arrears.session import map_concurrently
from arrears.sources import csv_extracts, csv_lines, csv_stitching, filesystem, scratch
from arrears.sources.batch_tables import BatchTable, KeyedTable
from arrears.sources.csv_extracts import (
    NUMBERED_FILES,
    ExtractError,
    read_csv_extracts,
    read_csv_table,
)
from arrears.sources.extracts import CERTIFICATE_FIELDS, Extracts
from tests.brute_force import group_by_key
from tests.comparison import assert_same_rows
from tests.frames import make_df, collect_row_set, collect_rows
from tests.made_up import arrow_schema, make_edge_case_tables

PEOPLE_SCHEMA = "src_pos bigint, id bigint, name string"


def read_people(spark, path) -> list[tuple]:
    return sorted(collect_rows(read_csv_table(spark, str(path), PEOPLE_SCHEMA)))


def test_maps_columns_by_header_and_parses_null_tokens(spark, tmp_path):
    path = tmp_path / "people.csv"
    lines = [
        '"Name","extra","ID"',
        '"a ""b"", c\\",x,007',
        "NA,x,12.0",
        "",
        " padded ",
        "",
    ]
    path.write_text("\r\n".join(lines), encoding="utf-8-sig")
    assert read_people(spark, path) == [
        (1, 7, 'a "b", c\\'),
        (2, 12, None),
        (3, None, " padded "),
    ]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("id,name\n1,a\n1x,b\n", "record 2: id is not a number"),
        ("id,name,extra\n1,a,b,c\n", "record 1: more fields"),
        ("id\n1\n", "no column name"),
        ("", "no column id, name"),
        ('id,name\n1,"a\nb"\n1x,c\n', "record 2: id is not a number"),
        ('id,name\n1,"a\n2,b\n', "ends within a quoted field"),
    ],
)
def test_rejects_malformed_extract(spark, tmp_path, content, complaint):
    (tmp_path / "people.csv").write_text(content)
    with pytest.raises(ExtractError, match=complaint):
        read_people(spark, tmp_path / "people.csv")


def test_preserves_row_order_across_splits_and_files(spark, configure, tmp_path):
    for part, ids in enumerate([range(0, 10), range(10, 3000), range(3000, 3500)]):
        (tmp_path / f"part-{part}.csv").write_text(
            "id,name\n" + "".join(f"{i},x\n" for i in ids)
        )
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    assert read_people(spark, tmp_path) == [(i + 1, i, "x") for i in range(3500)]


def test_quote_in_unquoted_field_is_literal_and_file_stays_splittable(
    spark, configure, calls_of, tmp_path
):
    (tmp_path / "people.csv").write_text(
        "id,name\n" + "".join(f'{i},Tubos 5" Ltda\n' for i in range(501))
    )
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    scans = calls_of(csv_extracts, "stage_splits")
    stitch_calls = calls_of(csv_extracts, "stitched_records")
    assert read_people(spark, tmp_path) == [
        (i + 1, i, 'Tubos 5" Ltda') for i in range(501)
    ]
    assert [len(scan.inputFiles()) for scan in scans] == [9] and not stitch_calls


def test_preserves_multiline_fields_across_splits(spark, configure, calls_of, tmp_path):
    rng = random.Random(0)
    names = [
        "x"
        + "".join(
            rng.choices(["a", ",", '"', "\n", "\r\n", "\n\n"], k=rng.randrange(6))
        )
        for _ in range(400)
    ]
    names[100] = "1,not a record\r\n" * 40
    for part, ids in enumerate([range(300), range(300, 400)]):
        with open(tmp_path / f"part-{part}.csv", "w", newline="") as file:
            csv.writer(file).writerows(
                [("id", "name"), (), *((i, names[i]) for i in ids)]
            )
            file.write('400,5" pipe' * part)
    configure({"spark.sql.files.maxPartitionBytes": "150"})
    scans = calls_of(csv_stitching, "stage_splits")
    assert read_people(spark, tmp_path) == [
        (i + 1, i, name) for i, name in enumerate([*names, '5" pipe'])
    ]
    assert len(scans[0].inputFiles()) > 30


@pytest.mark.parametrize("amount", ["12d", "7f", "0x1p4"])
def test_rejects_malformed_amount(spark, tmp_path, amount):
    (tmp_path / "amounts.csv").write_text(f"amount\n1e3\n-Infinity\n{amount}\n")
    with pytest.raises(ExtractError, match="record 3: amount is not a number"):
        read_csv_table(spark, str(tmp_path), "amount double")


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "part-0.csv").write_text("id,name\n1,2\n")
    (tmp_path / "part-1.csv").write_text("name,id\n3,4\n")
    with pytest.raises(ExtractError, match="header differs"):
        read_people(spark, tmp_path)


def test_reads_extracts_with_numbered_file_names(spark, tmp_path):
    for i, (name, file_name) in enumerate(NUMBERED_FILES.items()):
        (tmp_path / file_name).write_text(
            ",".join(arrow_schema(name).names[1:]) + f"\n{i}\n"
        )
    extracts = read_csv_extracts(spark, str(tmp_path))
    assert [extracts[name].first()[1] for name in NUMBERED_FILES] == list(range(7))


def test_directory_scan_matches_landing_table_scan(spark, awkward_dir, tmp_path):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    lines_by_file = group_by_key(
        (row["file_name"], row["raw_line"])
        for row in make_edge_case_tables()["certificate_csv"]
    )
    for name, lines in lines_by_file.items():
        (input_dir / name).write_text("\r\n".join(lines), encoding="utf-8-sig")
    parsed_df = csv_lines.scan_folder(spark, str(input_dir), CERTIFICATE_FIELDS)
    landing_df = Extracts.from_parquet(spark, awkward_dir)["certificate_csv"]
    assert_same_rows(parsed_df, csv_lines.scan_lines(landing_df, CERTIFICATE_FIELDS))

    csv_lines.quarantine_rejected(parsed_df, str(tmp_path))
    rejected = collect_row_set(spark.read.parquet(str(tmp_path / "rejected_lines")))
    assert len(rejected) == 8 and ("plain.csv", 3, "3,2020,1,x,extra") in rejected


def test_batch_writes_are_idempotent_and_incomplete_batches_are_ignored(
    spark, tmp_path
):
    table = BatchTable(spark, str(tmp_path / "table"), "key int, value string")
    for _ in range(2):
        table.write(make_df(spark, "value string, key bigint", [("a", 1)]), 0)
    writer_without_marker = table.read().write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.parquet(f"{table.path}/batch=1")
    assert collect_rows(table.read()) == [(1, "a")]

    table.append(make_df(spark, table.schema, [(2, "b")]))
    assert collect_row_set(table.read()) == {(1, "a"), (2, "b")} and collect_rows(
        table.read(before=1)
    ) == [(1, "a")]


def test_keyed_table_reads_from_latest_snapshot(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path / "table"),
        "key int, value string",
        ["key"],
        snapshot_every=2,
    )
    for changes in ([(1, "a"), (None, "a")], [(2, "b")], [(1, "c")], [(None, "d")]):
        table.append(make_df(spark, table.schema, changes))
    assert collect_row_set(table.read()) == {(1, "c"), (2, "b"), (None, "d")}
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch=2",
        "batch=3",
    }
    assert collect_row_set(table.read(before=2)) == {(1, "a"), (2, "b"), (None, "a")}


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3).withColumn("noise", rand()))
    checkpoint_dir = (
        spark.conf.get(scratch.CHECKPOINT_DIR, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert materialized_df.inputFiles() and all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_temporary_scratch_removes_only_its_own_tables(spark):
    retained_df = scratch.materialize(spark.range(3))
    with scratch.temporary_scratch(spark):
        (temp_df,) = map_concurrently(spark, scratch.materialize, [spark.range(3)])
    assert retained_df.count() == 3 and not filesystem.exists(
        spark, temp_df.inputFiles()[0]
    )


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_DIR", "spark.arrears.test.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        scratch.scratch_path(spark, "table")
