import math
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from arrears.jobs import models as jobs
from arrears.models import chance, forecast, imputation, payment
from arrears.models.convergence import ConvergenceWarning
from arrears.plans.ledger import Ledger
from arrears.sources.extracts import Extracts
from tests.brute_force import group_by_key
from tests.comparison import fetch
from tests.frames import collect_row_set, collect_rows
from tests.made_up import make_certificate, links, natures, scores, statuses


def error_ratio_to_baseline(examples: list[tuple]) -> float:
    """Return the ratio of model to baseline held-out MSE, given (nature, held_out, target, prediction) rows."""
    train_rows = [
        (nature, target)
        for nature, held_out, target, _ in examples
        if not held_out and target is not None
    ]
    nature_means = {
        nature: fmean(targets) for nature, targets in group_by_key(train_rows).items()
    }
    global_mean = fmean(target for _, target in train_rows)
    test_rows = [
        example for example in examples if example[1] and example[2] is not None
    ]
    assert len(test_rows) >= 2000
    baseline_mse = fmean(
        (target - nature_means.get(nature, global_mean)) ** 2
        for nature, _, target, _ in test_rows
    )
    return (
        fmean((target - predicted) ** 2 for _, _, target, predicted in test_rows)
        / baseline_mse
    )


def fetch_natures_by_certificate(input_dir: str) -> dict:
    return dict(fetch(input_dir, "SELECT numcda, idnaturezadivida FROM certificate"))


def test_payment_model_scores_every_certificate_and_beats_baseline(
    spark, data_dir, sample_dir
):
    result = collect_rows(jobs.payment_model(spark, data_dir))
    expected = fetch(
        data_dir, "SELECT numcda, status_name = 'Paga', numcda % 5 = 0 FROM certificate"
    )
    assert sorted(row[:3] for row in result) == sorted(expected)
    assert all(0 <= probability <= 1 for *_, probability in result)
    if data_dir == sample_dir:
        nature_ids = fetch_natures_by_certificate(data_dir)
        assert (
            error_ratio_to_baseline(
                [(nature_ids[n], held_out, paid, p) for n, paid, held_out, p in result]
            )
            < 0.98
        )


def test_saved_payment_model_reproduces_scores_without_target_leakage(
    spark, sample_dir, tmp_path
):
    expected = dict(
        collect_rows(
            jobs.payment_model(spark, sample_dir, str(tmp_path)).filter("held_out"),
            "numcda",
            "p_paid",
        )
    )
    extracts = Extracts.from_parquet(spark, sample_dir)
    masked_outcomes = {
        "codsituacaocda": lit(0),
        "datsituacao": lit(""),
        "valsaldo": lit(0.0),
    }
    held_out_df = (
        extracts["certificates"].filter("numcda % 5 = 0").withColumns(masked_outcomes)
    )
    ledger = Ledger(extracts.replacing(certificates=held_out_df))
    assert dict(
        collect_rows(payment.PaymentModel.load(spark, str(tmp_path)).score(ledger))
    ) == pytest.approx(expected)


def test_imputation_fills_missing_scores_and_beats_baseline(
    spark, data_dir, sample_dir
):
    result = collect_rows(jobs.score_imputation(spark, data_dir))
    expected = fetch(data_dir, "SELECT numcda, score, numcda % 5 = 0 FROM certificate")
    assert sorted(row[:3] for row in result) == sorted(expected)
    assert all(
        0 <= pred <= 1 and final == (pred if score is None else score)
        for _, score, _, pred, final in result
    )
    if data_dir == sample_dir:
        nature_ids = fetch_natures_by_certificate(data_dir)
        assert (
            error_ratio_to_baseline(
                [
                    (nature_ids[n], held_out, score, p)
                    for n, score, held_out, p, _ in result
                ]
            )
            < 0.7
        )


def test_imputation_does_not_train_on_held_out_scores(spark, extracts_dir):
    input_dir = extracts_dir(
        certificates=[make_certificate(numcda) for numcda in range(500)],
        recovery_scores=scores(
            *[(numcda, 0.2 if numcda % 5 else 1.0) for numcda in range(500)]
        ),
    )
    predictions_df = (
        imputation.impute_scores(Ledger.from_parquet(spark, input_dir))
        .select("predicted_score")
        .distinct()
    )
    assert collect_rows(predictions_df) == [(pytest.approx(0.2, abs=0.01),)]


def check_segments(rows: list[tuple]) -> None:
    points = np.array(
        [
            (math.log(count), math.log1p(balance), share)
            for _, count, balance, share, _ in rows
        ]
    )
    points = (points - points.mean(axis=0)) / np.where(
        points.std(axis=0) > 1e-12, points.std(axis=0), 1
    )
    segments = np.array([row[-1] for row in rows])
    assert set(segments) == set(range(5))
    distances = np.array(
        [
            ((points - points[segments == s].mean(axis=0)) ** 2).sum(axis=1)
            for s in range(5)
        ]
    )
    assert (distances.argmin(axis=0) == segments).mean() >= 0.95
    assert distances[segments, np.arange(len(points))].sum() <= 0.4 * (points**2).sum()


def test_segments_cover_every_debtor_and_are_compact(spark, data_dir):
    sql = """
        SELECT idpessoa, count(*), sum(greatest(balance, 0)), count(*) FILTER (status_name = 'Paga') / count(*)
        FROM liability GROUP BY idpessoa
    """
    result = collect_rows(jobs.debtor_segments(spark, data_dir))
    assert sorted(row[:4] for row in result) == sorted(fetch(data_dir, sql))
    if result:
        check_segments(result)


def test_single_outlier_does_not_collapse_other_segments(spark, extracts_dir):
    certificates = [
        make_certificate(numcda, 1000 + numcda / 100) for numcda in range(200)
    ] + [make_certificate(200, 1e15)]
    input_dir = extracts_dir(
        certificates=certificates, debtor_links=links(*[(i, i) for i in range(201)])
    )
    check_segments(collect_rows(jobs.debtor_segments(spark, input_dir)))


def test_each_distinct_profile_gets_own_segment_when_fewer_than_k(spark, extracts_dir):
    certificates = [make_certificate(1, None), make_certificate(2, 50.0)]
    input_dir = extracts_dir(
        certificates=certificates, debtor_links=links((1, 1), (1, 2), (2, 3))
    )
    assert collect_row_set(
        jobs.debtor_segments(spark, input_dir), "idpessoa", "segment"
    ) == {(1, 0), (2, 0), (3, 1)}


def test_forecast_reports_monthly_actuals_and_beats_flat_baseline(
    spark, data_dir, sample_dir
):
    sql = """
        SELECT category, registration_day FROM certificate WHERE category NOT NULL AND registration_day NOT NULL
    """
    days = group_by_key(fetch(data_dir, sql))
    result = collect_row_set(jobs.registration_forecast(spark, data_dir))
    expected = {
        (
            category,
            month,
            sum((day.year, day.month) == (2024, month) for day in days[category]),
        )
        for category in days
        for month in range(1, 13)
        if min(days[category]).year < 2024
    }
    assert {
        (category, start.month, actual) for category, start, actual, _ in result
    } == expected
    assert all(0 <= predicted < math.inf for *_, predicted in result)
    if data_dir == sample_dir:
        baseline = {
            category: sum(day.year == 2023 for day in days[category]) / 12
            for category in days
        }
        error = sum(abs(predicted - actual) for _, _, actual, predicted in result)
        assert error < 0.7 * sum(
            abs(baseline[category] - actual) for category, _, actual, _ in result
        )


def test_forecast_extrapolates_trend_and_ignores_target_year(spark, extracts_dir):
    years = [2021] * 10 + [2022] * 20 + [2023] * 30 + [2024] * 500
    certificates = [
        make_certificate(numcda, datcadastramento=f"{year}-03-20")
        for numcda, year in enumerate(years)
    ]
    ledger = Ledger.from_parquet(
        spark, extracts_dir(certificates=certificates, debt_natures=natures("ISS"))
    )
    by_month = dict(
        collect_rows(
            forecast.forecast_registrations(ledger, 2024),
            F.month("month_start"),
            "forecast_count",
        )
    )
    assert sum(by_month.values()) == pytest.approx(40) and by_month[3] > 30


def test_every_certificate_is_ranked_by_anomaly_score(spark, data_dir):
    result = sorted(
        collect_rows(
            jobs.unusual_certificates(spark, data_dir),
            "unusual_rank",
            "surprise",
            "numcda",
        )
    )
    assert sorted((numcda,) for *_, numcda in result) == sorted(
        fetch(data_dir, "SELECT numcda FROM certificate")
    )
    assert [rank for rank, *_ in result] == list(range(1, len(result) + 1))
    assert all(
        math.inf > row[1] >= next_row[1] >= 0
        for row, next_row in zip(result, result[1:])
    )


def test_anomalous_combinations_of_common_values_rank_first(spark, extracts_dir):
    fines = [
        make_certificate(numcda, 50.0, idnaturezadivida=1) for numcda in range(100)
    ]
    taxes = [
        make_certificate(numcda, 90_000.0, idnaturezadivida=2)
        for numcda in range(100, 200)
    ]
    anomalies = [
        make_certificate(900, 90_000.0, idnaturezadivida=1),
        make_certificate(901, 50.0, codfasecobranca=4),
    ]
    input_dir = extracts_dir(
        certificates=fines + taxes + anomalies,
        debt_natures=natures("Multa", "IPTU"),
        debt_statuses=statuses("Cobrança"),
    )
    top_ranked_df = jobs.unusual_certificates(spark, input_dir).filter(
        "unusual_rank <= 2"
    )
    assert collect_row_set(top_ranked_df, "numcda", "oddest_trait") == {
        (900, "balance_band"),
        (901, "phase"),
    }


def test_early_history_affects_forecast(spark, extracts_dir):
    def forecast_annual_total(extra_2010_count: int) -> float:
        years = [2010] * extra_2010_count + [*range(2009, 2024)] * 10
        certificates = [
            make_certificate(numcda, datcadastramento=f"{year}-03-20")
            for numcda, year in enumerate(years)
        ]
        input_dir = extracts_dir(certificates=certificates, debt_natures=natures("ISS"))
        return sum(
            count
            for (count,) in collect_rows(
                jobs.registration_forecast(spark, input_dir), "forecast_count"
            )
        )

    assert forecast_annual_total(0) == pytest.approx(10)
    assert 8 < forecast_annual_total(100) < 9.9


def test_fit_warns_when_max_iterations_is_reached(spark):
    train_df = spark.range(200).select(
        (col("id") / 50).alias("size"), (col("id") % 7).alias("code")
    )
    with pytest.warns(ConvergenceWarning, match="2 iterations"):
        chance.fit_probability_model(
            train_df,
            col("size") + col("code") > 5,
            ["code"],
            ["size"],
            max_iterations=2,
        )
