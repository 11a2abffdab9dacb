"""Removal effects of the states of an absorbing Markov chain.

The per-state success probabilities solve ``x = win + transitions @ x``, and removing a state fixes
its probability at 0. The chain is broadcast in sparse form, and each task solves that system for a
partition of the states. The cost grows with states times transitions, regardless of topology.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id

from shoptrail.operators.joins import lookup_join
from shoptrail.session import core_count
from shoptrail.storage.scratch import materialize, release

_TOLERANCE = 1e-14
_STEPS_PER_RESTART, _MAX_RESTARTS = 48, 2_000

# Target work per task, in states times transitions. This takes a minute or two.
_WORK_PER_TASK = 500_000_000


class _MarkovChain(NamedTuple):
    """Initial (``start``) and success (``win``) probabilities by state index, plus sparse transitions."""

    start: np.ndarray
    win: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    probabilities: np.ndarray

    def success_without(self, removed: list[int]) -> float:
        """Return the probability of success without entering any of the ``removed`` states.

        Uses generalised conjugate residuals, which long paths do not slow as they do fixed-point iteration.
        """

        def apply_transitions(vector: np.ndarray) -> np.ndarray:
            result = np.bincount(
                self.sources, self.probabilities * vector[self.targets], len(vector)
            )
            result[removed] = 0
            return result

        success, residual = 0.0, self.win.copy()
        residual[removed] = 0
        threshold = _TOLERANCE * np.linalg.norm(residual)
        basis = np.empty((_STEPS_PER_RESTART, len(residual)))
        gains = np.empty(_STEPS_PER_RESTART)
        for _ in range(_MAX_RESTARTS):
            for step in range(_STEPS_PER_RESTART):
                if np.linalg.norm(residual) <= threshold:
                    return max(float(success), 0.0)
                basis_vector = residual - apply_transitions(residual)
                coeffs = basis[:step] @ basis_vector
                basis_vector -= coeffs @ basis[:step]
                if (norm := np.linalg.norm(basis_vector)) <= 1e-4 * np.linalg.norm(
                    coeffs
                ):
                    break
                basis[step], gains[step] = (
                    basis_vector / norm,
                    (self.start @ residual - coeffs @ gains[:step]) / norm,
                )
                step_size = basis[step] @ residual
                success = success + step_size * gains[step]
                residual = residual - step_size * basis[step]
            # Fixed-point iterations between restarts keep the solver from stalling on long paths.
            for _ in range(_STEPS_PER_RESTART):
                success = success + self.start @ residual
                residual = apply_transitions(residual)
        raise ArithmeticError("The chain's walks do not seem to end")


def removal_probabilities(
    states: DataFrame, transitions: DataFrame, max_size: int = 10_000_000
) -> DataFrame:
    """Return each ``state`` with the chain's ``base_probability`` and the ``probability_without`` that state.

    ``states`` has ``state``, ``start`` (initial probability) and ``win`` (probability of success in
    the next step). ``transitions`` has ``state``, ``target`` and ``probability``. Raises ``ValueError``
    if states plus transitions, which take up to 24 bytes each, number more than ``max_size``.
    """
    spark = states.sparkSession
    states = materialize(
        states.withColumn("id", monotonically_increasing_id()), "states"
    )
    for key in ("state", "target"):
        transitions = lookup_join(
            transitions,
            states.selectExpr(f"state AS {key}", f"id AS {key}_id"),
            [key],
            "inner",
        )
    transitions = materialize(
        transitions.select("state_id", "target_id", "probability"), "moves"
    )
    if (size := states.count() + transitions.count()) > max_size:
        raise ValueError(
            f"The chain has {size} states and moves; group its rare states or raise max_size"
        )

    nodes = states.select("id", "start", "win").toArrow().sort_by("id")
    edges = transitions.toArrow()
    release(transitions)
    ids = nodes["id"].to_numpy()
    endpoints = (
        np.searchsorted(ids, edges[name].to_numpy())
        for name in ("state_id", "target_id")
    )
    chain = _MarkovChain(
        nodes["start"].to_numpy(),
        nodes["win"].to_numpy(),
        *endpoints,
        edges["probability"].to_numpy(),
    )
    broadcast_chain = spark.sparkContext.broadcast((ids, tuple(chain)))

    def evaluate_removals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        all_ids, arrays = broadcast_chain.value
        for batch in batches:
            indices = np.searchsorted(all_ids, batch["id"].to_numpy())
            probabilities = [
                _MarkovChain(*arrays).success_without([index]) for index in indices
            ]
            yield pa.record_batch(
                {"state": batch["state"], "probability_without": probabilities}
            )

    partitioned = states.repartition(
        max(core_count(spark), math.ceil(len(ids) * size / _WORK_PER_TASK)), "id"
    )
    return partitioned.mapInArrow(
        evaluate_removals, "state string, probability_without double"
    ).select(
        "state",
        lit(chain.success_without([])).alias("base_probability"),
        "probability_without",
    )
