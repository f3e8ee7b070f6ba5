"""Tests for duplicate person detection and record linkage. All names and tax IDs are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from arrears.jobs import debtors as jobs
from arrears.plans.ledger import Ledger
from arrears.plans.linkage import link_undocumented
from arrears.sources.extracts import Extracts
from tests import brute_force
from tests.comparison import fetch
from tests.frames import collect_row_set, collect_rows
from tests.made_up import company, individual, links


def test_similar_names_match_brute_force_pairs(spark, data_dir):
    persons = fetch(
        data_dir,
        "SELECT idpessoa, descnome FROM person WHERE idpessoa NOT NULL AND descnome NOT NULL",
    )
    names = [
        (person, name)
        for person, raw in persons
        if (name := brute_force.normalise_name(raw))
    ]
    by_length = brute_force.group_by_key(
        (len(name), (person, name)) for person, name in names
    )
    expected = {
        (min(a, b), max(a, b), distance)
        for a, short in names
        for b, long in by_length[len(short)] + by_length[len(short) + 1]
        if a != b
        and (len(short) < 4 or short[:2] == long[:2] or short[-2:] == long[-2:])
        if (distance := brute_force.edit_distance(short, long)) < 2
    }
    assert collect_row_set(jobs.similar_debtor_names(spark, data_dir)) == expected


def test_every_undocumented_person_gets_one_consistent_master_record(spark, data_dir):
    sql = "SELECT idpessoa FROM person WHERE idpessoa NOT NULL AND coalesce(numcpf, numcnpj, 0) <= 0"
    expected = fetch(data_dir, sql)
    result = jobs.debtor_record_linkage(spark, data_dir).collect()
    assert sorted((row.idpessoa,) for row in result) == sorted(expected)
    for master_id, members in brute_force.group_by_key(
        (row.master_id, row) for row in result
    ).items():
        assert master_id == min(row.idpessoa for row in members)
        assert {row.id_count for row in members} == {len(members)}
        assert (
            len(
                {
                    (row.master_name, row.master_document, row.is_company)
                    for row in members
                }
            )
            == 1
        )


def test_linkage_requires_rare_codebtor_only_for_common_names(spark, extracts_dir):
    common_codebtor_pairs = [(person, 60) for person in (103, 104, *range(1000, 1500))]
    input_dir = extracts_dir(
        individuals=[
            *[
                individual(person, f"Ana {person}{person} Silva", person)
                for person in range(1000, 4000)
            ],
            *[individual(person, "Ana Silva") for person in range(100, 105)],
            individual(300, "Ana Sylva"),
            individual(1, "Zébulo Quintanar Vrax"),
            individual(2, "ZEBULO QUINTANAR  VRAZ", 0),
            individual(3, "Zebulo Quintanar Vrax", 111),
            individual(4, "Orquídea Belmonte Fux"),
            individual(5, "Orquídea Belmonte Fux", 222),
            individual(6, "Orquídea Belmonte Fux", 333),
            individual(7, None),
            individual(8, None),
        ],
        companies=[company(9, "Zebulo Quintanar Vrax")],
        debtor_links=[
            link
            for numcda, pair in enumerate(
                [(100, 50), (101, 50), (300, 50), (102, 51), *common_codebtor_pairs]
            )
            for link in links((numcda, pair[0]), (numcda, pair[1]))
        ],
    )
    result = {
        row.idpessoa: row
        for row in jobs.debtor_record_linkage(spark, input_dir).collect()
    }
    merged = {
        person: row.master_id
        for person, row in result.items()
        if row.master_id != person
    }
    assert merged == {2: 1, 101: 100, 300: 100}
    assert (result[2].master_name, result[2].master_document) == (
        "Zébulo Quintanar Vrax",
        "111",
    )
    assert result[4].master_document is None
    assert [result[person].evidence for person in (2, 101, 102, 9)] == [
        "name",
        "co-debtor",
        None,
        None,
    ]


def test_linkage_has_high_recall_and_precision_with_masked_tax_ids(spark, sample_dir):
    extracts = Extracts.from_parquet(spark, sample_dir)
    masked_extracts = extracts.replacing(
        individuals=extracts["individuals"].withColumn(
            "numcpf", lit(None).cast("bigint")
        ),
        companies=extracts["companies"].withColumn("numcnpj", lit(None).cast("bigint")),
    )
    documented = fetch(
        sample_dir,
        "SELECT DISTINCT idpessoa FROM person_row WHERE coalesce(numcpf, numcnpj) > 0",
    )
    truth = dict(
        collect_rows(
            jobs.person_identity_resolution(spark, sample_dir), "idpessoa", "master_id"
        )
    )
    predicted = dict(
        collect_rows(
            link_undocumented(Ledger(masked_extracts)), "idpessoa", "master_id"
        )
    )

    def count_linked_pairs(*clusterings: dict) -> int:
        sizes = Counter(
            tuple(labels[person] for labels in clusterings)
            for (person,) in documented
            if person in truth
        )
        return sum(size * (size - 1) // 2 for size in sizes.values())

    assert count_linked_pairs(truth, predicted) / count_linked_pairs(truth) > 0.9
    assert count_linked_pairs(truth, predicted) / count_linked_pairs(predicted) > 0.9


@pytest.mark.parametrize("others", [0, 100, 1000])
def test_exclusive_codebtor_links_same_name_records_at_any_dataset_size(
    spark, extracts_dir, others
):
    # Every third filler record shares the name under test, making it extremely common.
    filler = [
        individual(person, f"{person} {person}" if person % 3 else "Ana Silva")
        for person in range(10, others)
    ]
    ambiguous_records = [
        individual(-i, "Orquídea Belmonte Fux", i // 3 * i) for i in range(1, 5)
    ]
    input_dir = extracts_dir(
        individuals=[
            individual(1, "Ana Silva"),
            individual(2, "Ana Silva"),
            *filler,
            *ambiguous_records,
        ],
        debtor_links=links((1, 1), (1, 3), (2, 2), (2, 3)),
    )
    linked_df = jobs.debtor_record_linkage(spark, input_dir).filter("id_count > 1")
    assert collect_row_set(linked_df, "idpessoa", "master_id", "evidence") == {
        (1, 1, "co-debtor"),
        (2, 1, "co-debtor"),
    }
