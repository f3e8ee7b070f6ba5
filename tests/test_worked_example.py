"""Tests on a small portfolio with hand-calculated expected results. All names and tax numbers are synthetic."""

import math
from datetime import date, datetime

import pytest

from arrears.jobs import get_job_registry
from arrears.streaming.updates import UpdateIngestion
from tests.frames import collect_rows
from tests.made_up import (
    make_certificate,
    company,
    individual,
    links,
    natures,
    scores,
    statuses,
    update,
    write_extracts,
)

OPEN = "Cobrança"
PAID = "Paga"
UNNAMED = "Não Identificado"
LONG_NAME = "é" * 256

SETTLEMENT = update(1, 1, "2025-02-10", codsituacaocda=2, valsaldo=0.0) | {
    "received_at": datetime(2025, 2, 11)
}
TABLES = {
    "certificates": [
        make_certificate(1, 100.0, anoinscricao=2024, datcadastramento="2020-01-15"),
        make_certificate(2, 300.0, anoinscricao=2019, datcadastramento="2020-03-01"),
        make_certificate(
            3,
            50.0,
            anoinscricao=2019,
            idnaturezadivida=2,
            codsituacaocda=2,
            datcadastramento="2020-01-31",
        ),
        make_certificate(1, 999.0, anoinscricao=2024, datcadastramento="30/01/2020"),
        make_certificate(
            4,
            -20.0,
            anoinscricao=None,
            idnaturezadivida=9,
            codsituacaocda=9,
            datcadastramento=None,
        ),
    ],
    "recovery_scores": scores((1, 0.25), (1, 0.5), (3, 1.0), (8, 0.5)),
    "debtor_links": links((1, 7), (1, 8), (3, 7), (2, 9), (None, 7)),
    "individuals": [
        individual(7, "Inês", 123),
        individual(7, "Inês", 123),
        individual(6, None),
    ],
    "companies": [company(8, "Vila Ltda"), company(6, LONG_NAME, 456)],
    "debt_natures": natures("IPTU", "ISS"),
    "debt_statuses": statuses(OPEN, PAID),
    "certificate_updates": [
        SETTLEMENT,
        SETTLEMENT,
        update(2, 2, "2025-12-30", valsaldo=350.0),
        update(3, 5, "2025-12-30", idnaturezadivida=2, valsaldo=70.0),
        update(4, None, "2025-12-31", valsaldo=2e16),
        update(5, 3, "2025-02-30"),
    ],
    "search_requests": [
        {
            "request_id": 1,
            "natureza": "ipt",
            "sort_by": "valor",
            "page_offset": 3,
            "page_limit": 3,
        },
        {"request_id": 2, "numcda": " 3 "},
        {"request_id": 3, "numcda": "3"},
        {"request_id": 4, "minano": 2025},
        {"request_id": 5, "page_limit": 0},
    ],
}

# Each row of certificate 1 joins to two scores and two debtors.
CERTIFICATE_1_DEBTORS = [("Inês", "123", "PF"), ("Vila Ltda", None, "PJ")]
SCORE_DEBTOR_PAIRS = [
    (score, *debtor) for score in (0.25, 0.5) for debtor in CERTIFICATE_1_DEBTORS
]


def month_end(month: int) -> date:
    return date.fromordinal(date(2025 + month // 12, month % 12 + 1, 1).toordinal() - 1)


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("example"), **TABLES)


def test_outliers_are_strictly_above_q3_plus_three_iqr(spark, extracts_dir):
    balances = [-5.0, 0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 18.0, 19.0]
    input_dir = extracts_dir(
        certificates=[
            make_certificate(number, balance) for number, balance in enumerate(balances)
        ]
    )
    assert collect_rows(get_job_registry()["balance_outliers"](spark, input_dir)) == [
        (9, 1, 2020, 19, 2, 6)
    ]


def test_leading_digits_are_compared_with_benford_distribution(spark, example_dir):
    digits_df = get_job_registry()["balance_first_digits"](spark, example_dir).filter(
        "name = 'IPTU' AND digit <= 3"
    )
    expected = [
        (1, 1, 0.5, math.log10(2)),
        (2, 0, 0, math.log10(3 / 2)),
        (3, 1, 0.5, math.log10(4 / 3)),
    ]
    actual = sorted(
        collect_rows(
            digits_df, "digit", "certificate_count", "observed_share", "expected_share"
        )
    )
    assert actual == [pytest.approx(row) for row in expected]


def test_drift_is_kolmogorov_smirnov_distance(spark, extracts_dir):
    prior_rows = [
        row | {"source_table": "recovery_scores"}
        for row in scores((1, -0.0), (2, 0.5), (3, math.nan))
    ]
    input_dir = extracts_dir(
        prior_extract=prior_rows,
        recovery_scores=scores((1, 0.0), (2, 0.75), (2, 0.75), (3, 1.0)),
    )
    drift = {
        row[:2]: row[2:]
        for row in collect_rows(get_job_registry()["extract_drift"](spark, input_dir))
    }
    assert len(drift) == 27 and drift["companies", "descnome"] == (
        0,
        0,
        0,
        0,
        0,
        0,
        None,
    )
    assert drift["recovery_scores", "probrecuperacao"] == (3, 4, 1, 0, 2, 3, 0.75)


def test_rejected_updates_are_quarantined_with_full_record_and_reason(
    spark, example_dir, tmp_path
):
    get_job_registry()["stream_update_intake"](spark, example_dir, str(tmp_path))
    quarantined_rows = (
        UpdateIngestion(spark, str(tmp_path))
        .quarantine.read()
        .drop("delay_days")
        .orderBy("src_pos")
        .collect()
    )
    expected_rejections = zip(
        TABLES["certificate_updates"][-2:], ["no_number", "bad_date"]
    )
    assert [row.asDict() for row in quarantined_rows] == [
        row | {"outcome": reason} for row, reason in expected_rejections
    ]
