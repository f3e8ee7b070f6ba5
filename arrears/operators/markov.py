"""Exact absorption probabilities of a Markov chain, computed by state elimination."""

import math
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from arrears.operators.frames import as_single_group, union_all
from arrears.operators.joins import salted_join
from arrears.operators.skew import find_hot_keys
from arrears.settings import TASK_EDGES
from arrears.sources.scratch import materialize


def absorption_probabilities(transitions: DataFrame, states: DataFrame) -> DataFrame:
    """Return each ``state`` with ``chance``, its probability of being absorbed in a success state.

    ``states`` must be materialized and have ``state`` and ``payoff``: 1 for absorbing success states, 0 for absorbing
    failure states, and null for non-absorbing states. ``transitions`` has ``source``, ``target`` and ``probability``.
    A walk that is never absorbed counts as a failure.

    Each iteration selects a batch of non-absorbing states, computes their exit probabilities, and redirects incoming
    transitions to those exits. This solves cycles in closed form, however low their exit probability. The batch is
    the larger of a block that one task can solve and an independent set, which covers a constant fraction of a
    sparse chain.
    """
    block_size = max(1, math.isqrt(TASK_EDGES.of(states.sparkSession)))
    pending = states.where(col("payoff").isNull()).select(col("state").alias("source"))
    transitions = materialize(transitions.join(pending, "source", "left_semi"))
    for seed in count():
        is_last_batch = pending.count() <= block_size
        batch = (
            pending
            if is_last_batch
            else materialize(_select_independent_set(pending, transitions, seed))
        )
        if batch.count() > block_size:
            visits = _expected_self_visits(batch, transitions)
        else:
            batch = materialize(pending.orderBy("source").limit(block_size))
            visits = _expected_visits_within(batch, transitions)
        transitions = materialize(_rerouted(transitions, batch, visits))
        if is_last_batch:
            break
        pending = materialize(pending.join(batch, "source", "left_anti"))

    successes = _with_target_flag(
        transitions, states.where(col("payoff") > 0).select("state"), "wins"
    ).where("wins")
    totals = successes.groupBy(col("source").alias("state")).agg(
        least(F.sum("probability"), lit(1.0)).alias("won")
    )
    success_probability = coalesce("payoff", "won", lit(0.0)).alias("chance")
    return states.join(totals, "state", "left").select("state", success_probability)


def _with_target_flag(
    transitions: DataFrame, target_states: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col`` to the materialized ``transitions``, true where the target is in ``target_states``."""
    flagged_targets = target_states.toDF("target").withColumn(flag_col, lit(True))
    hot_keys = find_hot_keys(transitions, "target").spread("source")
    return salted_join(
        transitions, flagged_targets, "target", "left", left_hot=hot_keys
    ).fillna(False, flag_col)


def _select_independent_set(
    pending: DataFrame, transitions: DataFrame, seed: int
) -> DataFrame:
    """Select pending states that hash lower than all their pending neighbours. High-degree states rarely qualify."""
    edges = _with_target_flag(transitions, pending, "is_open").where(
        "is_open AND source != target"
    )
    source_hash_is_higher = xxhash64("source", lit(seed)) > xxhash64(
        "target", lit(seed)
    )
    excluded = (
        when(source_hash_is_higher, col("source"))
        .otherwise(col("target"))
        .alias("source")
    )
    return pending.join(
        edges.join(pending, "source", "left_semi").select(excluded).distinct(),
        "source",
        "left_anti",
    )


def _expected_self_visits(batch: DataFrame, transitions: DataFrame) -> DataFrame:
    self_loops = batch.join(transitions.where("source = target"), "source", "left")
    visits = try_divide(lit(1.0), 1 - zeroifnull("probability"))
    return self_loops.select(
        "source", col("source").alias("via"), visits.alias("visits")
    )


def _expected_visits_within(batch: DataFrame, transitions: DataFrame) -> DataFrame:
    """Compute the expected visits from each ``source`` to each ``via`` before a walk exits a small batch of states."""

    def compute_fundamental_matrix(
        chain: pd.DataFrame, states: pd.DataFrame
    ) -> pd.DataFrame:
        index = pd.Index(states["source"])
        internal = chain[chain["stays"].astype(bool)]
        matrix = np.zeros((len(index), len(index)))
        matrix[
            index.get_indexer(internal["source"]), index.get_indexer(internal["target"])
        ] = internal["probability"]

        # Exclude states with no path out of the batch so that the linear system has a unique solution.
        can_exit = index.isin(chain["source"].drop(internal.index))
        while (frontier := matrix[:, can_exit].any(axis=1) & ~can_exit).any():
            can_exit |= frontier
        visits = np.linalg.inv(
            np.eye(can_exit.sum()) - matrix[np.ix_(can_exit, can_exit)]
        )
        src, via = np.nonzero(visits > 0)
        return pd.DataFrame(
            {
                "source": index[can_exit][src],
                "via": index[can_exit][via],
                "visits": visits[src, via],
            }
        )

    batch_transitions = _with_target_flag(transitions, batch, "stays").join(
        batch, "source", "left_semi"
    )
    # Aggregate each state's exit transitions into one row, so the task's input is at most quadratic in the batch size.
    target = when(col("stays"), col("target")).otherwise(col("source")).alias("target")
    chain = batch_transitions.groupBy("source", target, "stays").agg(
        F.sum("probability").alias("probability")
    )
    schema = "source bigint, via bigint, visits double"
    return (
        as_single_group(chain)
        .cogroup(as_single_group(batch))
        .applyInPandas(compute_fundamental_matrix, schema)
    )


def _rerouted(transitions: DataFrame, batch: DataFrame, visits: DataFrame) -> DataFrame:
    """Rewrite transitions to bypass the ``batch`` states, which now transition directly to their exits."""
    outgoing = (
        _with_target_flag(transitions, batch, "stays")
        .where("NOT stays")
        .withColumnRenamed("source", "via")
    )
    exit_probability = F.sum(col("visits") * col("probability")).alias("probability")
    exits = materialize(
        visits.join(outgoing, "via").groupBy("source", "target").agg(exit_probability)
    )
    hot_keys = find_hot_keys(transitions, "target").spread("source")
    others = transitions.join(batch, "source", "left_anti")
    others = salted_join(
        others,
        exits.toDF("target", "exit", "onward"),
        "target",
        "left",
        left_hot=hot_keys,
    ).select(
        "source",
        coalesce("exit", "target").alias("target"),
        (col("probability") * coalesce("onward", lit(1.0))).alias("probability"),
    )
    return (
        union_all([exits, others])
        .groupBy("source", "target")
        .agg(F.sum("probability").alias("probability"))
    )
