import numpy as np
import pytest
from pyspark.sql.functions import lit, month, pmod

from arrears.definitions import sql_definition
from arrears.jobs import history as jobs
from arrears.operators import markov
from arrears.plans.current_certificates import CurrentCertificates
from arrears.sources.extracts import Extracts
from tests.comparison import assert_same_rows, fetch, query
from tests.frames import make_df, collect_row_set, collect_rows
from tests.made_up import make_certificate, statuses, update


def test_merge_is_idempotent_and_independent_of_batch_order(
    spark, awkward_dir, tmp_path
):
    extracts = Extracts.from_parquet(spark, awkward_dir)
    current = CurrentCertificates(spark, str(tmp_path))
    updates_df = extracts["certificate_updates"]
    current.reset(extracts["certificates"])
    for bucket in (2, 0, 1):
        current.merge(updates_df.filter(pmod("src_pos", lit(3)) == bucket))
    batches_before_replay = current.table.batches(), current.quarantine.batches()
    current.merge(updates_df)

    assert (
        current.table.batches(),
        current.quarantine.batches(),
    ) == batches_before_replay
    assert_same_rows(
        current.read(), query(awkward_dir, sql_definition("certificate_upsert"))
    )
    invalid_rows = fetch(
        awkward_dir,
        "SELECT src_pos FROM update_row WHERE numcda IS NULL OR status_time IS NULL",
    )
    assert collect_row_set(current.quarantine.read(), "src_pos") == set(invalid_rows)


def test_periods_are_ordered_by_status_time_not_arrival(spark, extracts_dir):
    input_dir = extracts_dir(
        certificates=[make_certificate(1, datsituacao="sem data")],
        certificate_updates=[
            update(1, 1, "2025-03-01", codsituacaocda=None),
            update(2, 1, "2025-01-01"),
            update(2, 1, "2025-01-01"),
            update(3, 1, "2025-03-01"),
        ],
    )
    months = [month("valid_from"), month("valid_to")]
    periods = collect_row_set(
        jobs.status_history(spark, input_dir),
        "period_no",
        "codsituacaocda",
        *months,
        "version_count"
    )
    assert periods == {(1, 1, None, 3, 2), (2, None, 3, 3, 1), (3, 1, 3, None, 1)}


def test_payment_probability_matches_transition_matrix_power(spark, data_dir):
    transitions = fetch(
        data_dir, "SELECT from_code, to_code, count(*) FROM status_move GROUP BY ALL"
    )
    status_names = dict(fetch(data_dir, "SELECT status_code, status_name FROM status"))
    codes = sorted({code for transition in transitions for code in transition[:2]})
    counts = np.zeros((len(codes), len(codes)))
    for source, target, count in transitions:
        counts[codes.index(source), codes.index(target)] = count
    transition_matrix = np.eye(len(codes))
    for index, code in enumerate(codes):
        if counts[index].any() and status_names.get(code) not in ("Paga", "Cancelada"):
            transition_matrix[index] = counts[index] / counts[index].sum()
    probabilities = np.linalg.matrix_power(transition_matrix, 2**16) @ [
        status_names.get(code) == "Paga" for code in codes
    ]

    expected = [
        (code, outgoing_count, pytest.approx(p, abs=1e-9))
        for code, outgoing_count, p in zip(codes, counts.sum(axis=1), probabilities)
    ]
    assert sorted(collect_rows(jobs.status_outlook(spark, data_dir))) == expected


def test_closed_cycle_has_zero_payment_probability_and_paid_status_is_absorbing(
    spark, extracts_dir
):
    status_paths = [(3, 1, 4), (3, 4, 5, 4), (3, 2, 1), (3, 1)]
    updates = [
        update(10 * number + step, number, "2025-01-01", codsituacaocda=code)
        for number, path in enumerate(status_paths)
        for step, code in enumerate(path)
    ]
    input_dir = extracts_dir(
        certificate_updates=updates, debt_statuses=statuses("Paga", "Cancelada")
    )
    probabilities = dict(
        collect_rows(jobs.status_outlook(spark, input_dir), "codsituacaocda", "p_paid")
    )
    assert probabilities == {1: 1, 2: 0, 3: 0.5, 4: 0, 5: 0}


def test_long_slowly_absorbing_chain_is_solved_exactly_in_few_iterations(
    spark, configure, calls_of
):
    configure({"spark.arrears.taskEdges": "30"})
    iterations = calls_of(markov, "_rerouted")
    num_states = 60
    success = -1
    failure = -2
    cycle_states = (-3, -4)
    ring_edges = [
        (state, (state + step) % num_states, 0.33)
        for state in range(num_states)
        for step in (-1, 0, 1)
    ]
    exit_edges = [
        (state, (success, failure, cycle_states[0])[state * 3 // num_states], 0.01)
        for state in range(num_states)
    ]
    cycle_edges = [(*cycle_states, 1.0), (*reversed(cycle_states), 1.0)]
    transitions_df = make_df(
        spark,
        "source bigint, target bigint, probability double",
        ring_edges + exit_edges + cycle_edges,
    )
    payoffs = [
        (success, 1.0),
        (failure, 0.0),
        *((state, None) for state in [*cycle_states, *range(num_states)]),
    ]
    probabilities = dict(
        collect_rows(
            markov.absorption_probabilities(
                transitions_df, make_df(spark, "state bigint, payoff double", payoffs)
            )
        )
    )

    coefficients = np.eye(num_states)
    for source, target, probability in ring_edges:
        coefficients[source, target] -= probability
    exact = np.linalg.solve(
        coefficients, [0.01 * (target == success) for _, target, _ in exit_edges]
    )
    assert probabilities == pytest.approx(
        {
            success: 1,
            failure: 0,
            **dict.fromkeys(cycle_states, 0),
            **dict(enumerate(exact)),
        },
        abs=1e-12,
    )
    assert len(iterations) <= 10


def test_audit_trail_tracks_all_raw_fields_for_updates_only(spark, extracts_dir):
    input_dir = extracts_dir(
        certificates=[
            make_certificate(1),
            make_certificate(2),
            make_certificate(3, None),
            make_certificate(4),
        ],
        certificate_updates=[
            update(11, 1, "2025-01-01"),
            update(12, 2, "2020-03-01", valsaldo=2e16),
            update(13, 3, "2020-03-01", valsaldo=2e16),
            update(14, 4, "2019-01-01", codsituacaocda=2),
            update(15, 4, "2020-03-01", codfasecobranca=None),
        ],
    )
    assert collect_row_set(
        jobs.certificate_changes(spark, input_dir).drop("changed_at")
    ) == {
        (1, 11, "datsituacao", "2020-03-01", "2025-01-01"),
        (2, 12, "valsaldo", "100.0", "2.0E16"),
        (3, 13, "valsaldo", None, "2.0E16"),
        (4, 15, "codfasecobranca", "1", None),
    }
