"""Check the analyses against results calculated by hand or directly from each metric's definition."""

import random
from datetime import date
from decimal import Decimal
from itertools import combinations, product

import pytest

from arrears.plans import debtors, enforcement, portfolio, recovery
from arrears.plans.ledger import Ledger
from tests.frames import collect_row_set, collect_rows
from tests.made_up import make_certificate, company, links, natures, scores, statuses

PAID, CANCELLED = 2, 3


@pytest.fixture
def ledger(spark, extracts_dir):
    lookup_tables = {
        "debt_natures": natures("ISS"),
        "debt_statuses": statuses("Cobrança", "Paga", "Cancelada"),
    }
    return lambda **tables: Ledger.from_parquet(
        spark, extracts_dir(**lookup_tables, **tables)
    )


def test_gini_matches_pairwise_definition(ledger, as_if_large):
    balances = random.Random(0).choices(range(1, 40), k=101)
    gini = sum(abs(a - b) for a, b in combinations(balances, 2)) / (
        len(balances) * sum(balances)
    )
    top_share = sum(sorted(balances)[-2:]) / sum(balances)
    debt_ledger = ledger(
        certificates=[
            make_certificate(number, balance) for number, balance in enumerate(balances)
        ]
    )
    assert collect_rows(
        portfolio.compute_balance_concentration(debt_ledger), "gini", "top_share"
    ) == [pytest.approx((gini, top_share))]


def test_auc_equals_fraction_of_correctly_ranked_pairs(ledger, as_if_large):
    rng = random.Random(0)
    cases = [
        (rng.choice([PAID, CANCELLED, 99]), rng.randrange(21) / 20) for _ in range(120)
    ]
    paid, unpaid = (
        [score for status, score in cases if (status == PAID) == is_paid]
        for is_paid in (True, False)
    )
    auc = sum((a > b) + (a == b) / 2 for a, b in product(paid, unpaid)) / (
        len(paid) * len(unpaid)
    )
    debt_ledger = ledger(
        certificates=[
            make_certificate(number, codsituacaocda=status)
            for number, (status, _) in enumerate(cases)
        ],
        recovery_scores=scores(
            *[(number, score) for number, (_, score) in enumerate(cases)]
        ),
    )
    assert collect_rows(recovery.compute_auc_by_year(debt_ledger)) == [
        (2020, len(paid), len(unpaid), pytest.approx(auc))
    ]


def test_audit_sample_intervals_include_upper_bound(ledger):
    debt_ledger = ledger(
        certificates=[
            make_certificate(1, 1.0),
            make_certificate(2, 1.0),
            make_certificate(3, 6.0),
            make_certificate(4, -9.0),
        ]
    )
    assert collect_row_set(
        portfolio.draw_audit_sample(debt_ledger, points=4), "numcda", "hits"
    ) == {(1, 1), (3, 3)}


def test_survival_curve_censors_cancelled_certificates(ledger):
    outcomes = [
        (PAID, "2020-03-01"),
        (CANCELLED, "2020-04-01"),
        (PAID, "2020-05-01"),
        (PAID, "2020-06-01"),
    ]
    certificates = [
        make_certificate(n, codsituacaocda=status, datsituacao=day)
        for n, (status, day) in enumerate(outcomes)
    ]
    curve_df = recovery.estimate_survival_curve(
        ledger(certificates=certificates), date(2024, 12, 31)
    )
    assert collect_row_set(curve_df, "period_no", "at_risk", "unpaid_share") == {
        (0, 4, 0.75),
        (2, 2, 0.375),
        (3, 1, 0),
    }


def test_remainder_cents_are_allocated_to_lowest_debtor_ids(ledger):
    debt_ledger = ledger(
        certificates=[make_certificate(1, 100.01)],
        debtor_links=links((1, 9), (1, 5), (1, 7), (1, 7), (1, None)),
    )
    shares = dict(
        collect_rows(debtors.exposure(debt_ledger), "idpessoa", "apportioned_balance")
    )
    assert shares == {5: Decimal("33.34"), 7: Decimal("33.34"), 9: Decimal("33.33")}


def test_certificate_shared_by_branches_is_counted_once(ledger):
    # The companies and their tax IDs are synthetic.
    debt_ledger = ledger(
        certificates=[make_certificate(1, 10.0), make_certificate(2, -3.0)],
        debtor_links=links((1, 1), (1, 2), (2, 2)),
        companies=[company(1, "Matriz", 12_000_199), company(2, "Filial", 12_000_277)],
    )
    assert collect_rows(debtors.company_groups(debt_ledger)) == [(12, 2, 2, 7)]


def test_duplicate_enrolment_matching_is_not_transitive(ledger):
    debt_ledger = ledger(
        certificates=[make_certificate(n) for n in (1, 2, 3)],
        debtor_links=links((1, 7), (2, 7), (2, 8), (3, 8)),
    )
    assert collect_row_set(
        debtors.duplicate_enrolments(debt_ledger), "numcda", "duplicate_of"
    ) == {(2, 1), (3, 2)}


def test_filings_include_all_unexpired_claims_of_debtors_meeting_threshold(ledger):
    time_barred = make_certificate(
        9,
        5000.0,
        anoinscricao=2010,
        datsituacao="2019-12-30",
        datcadastramento="2010-01-01",
    )
    debt_ledger = ledger(
        certificates=[
            *(
                make_certificate(number, anoinscricao=2020 - number)
                for number in range(4)
            ),
            time_barred,
        ],
        debtor_links=links((0, 7), (1, 7), (2, 7), (3, 8), (9, 7), (9, 8)),
    )
    filings_df = enforcement.court_filings(
        debt_ledger, date(2024, 12, 31), worth_suing=Decimal(300), per_filing=2
    )
    assert collect_row_set(filings_df) == {
        (7, 9, None, True, 2010, 5000, 300),
        (7, 2, 1, False, 2018, 100, 300),
        (7, 1, 1, False, 2019, 100, 300),
        (7, 0, 2, False, 2020, 100, 300),
    }


def test_debt_is_enforceable_on_last_day_of_limitation_period(ledger):
    debt_ledger = ledger(
        certificates=[
            make_certificate(1, datsituacao="2020-03-01"),
            make_certificate(2, datsituacao="2020-02-29"),
        ]
    )
    schedule_df = enforcement.limitation_schedule(debt_ledger, date(2025, 3, 1))
    assert collect_row_set(
        schedule_df, "lapse_year", "lapsed", "certificate_count"
    ) == {(2025, False, 1), (2025, True, 1)}
