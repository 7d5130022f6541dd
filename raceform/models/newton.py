"""Numerical routines for logistic regression, run on executors over Arrow batches.

The objective is the total log loss plus half the sum of squared weights. The first weight is the
intercept and is not regularized. Partial sums are packed into a flat vector for Spark to aggregate:
row count, positive count, loss, gradient and Hessian.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_STEPS = 1000

# A fit converges when a full step's predicted decrease is below this fraction of the objective.
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class ModelSpec:
    """A model's label column, features with their fill values, and optional row filter.

    ``within`` is an inclusive range filter, given as ``(column, lower, upper)``.
    """

    label: str
    medians: Mapping[str, float]
    within: tuple[str, int, int] | None = None

    def examples(
        self, batch: pa.RecordBatch | pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        if self.within:
            column, lower, upper = self.within
            values = np.asarray(batch[column])
            batch = batch.filter((values >= lower) & (values <= upper))
        x = np.ones((batch.num_rows, len(self.medians) + 1), order="F")
        for i, (name, median) in enumerate(self.medians.items(), start=1):
            x[:, i] = batch[name].cast(pa.float64()).fill_null(median)
        return x, np.asarray(batch[self.label], dtype=float)


@dataclass
class Descent:
    """Newton's method with step halving. Pass ``observe`` the sums at ``trial`` until ``done``."""

    trial: np.ndarray
    accepted: np.ndarray
    objective: float = np.inf
    done: bool = False

    @classmethod
    def opened(cls, sums: np.ndarray) -> "Descent":
        """Warm-start the optimizer from the aggregated output of ``compute_initial_sums``."""
        initial_weights, _ = newton_step(sums, np.zeros(math.isqrt(len(sums) - 3)))
        return cls(initial_weights, initial_weights)

    def observe(self, sums: np.ndarray) -> None:
        n_rows, _, loss = sums[:3]
        objective = loss + self.trial[1:] @ self.trial[1:] / 2
        if objective > self.objective:
            self.trial = (self.trial + self.accepted) / 2
        elif objective > n_rows * np.log(2) and self.trial.any():
            # The warm start is worse than all-zero weights, so restart from zero.
            self.trial = np.zeros_like(self.trial)
        else:
            step, predicted_decrease = newton_step(sums, self.trial)
            self.accepted, self.objective = self.trial, objective
            self.trial = self.trial + step
            self.done = predicted_decrease < _TOLERANCE * max(objective, 1)


def newton_step(sums: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the Newton step and the decrease predicted by the objective's quadratic model."""
    n_weights = len(weights)
    penalty = np.r_[1e-12, np.ones(n_weights - 1)]
    gradient = sums[3 : 3 + n_weights] + penalty * weights
    hessian = sums[3 + n_weights :].reshape(n_weights, n_weights) + np.diag(penalty)
    step = -np.linalg.solve(hessian, gradient)
    return step, -gradient @ step / 2


def compute_loss_sums(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    z = x @ weights
    p = (1 + np.tanh(z / 2)) / 2
    loss = np.sum(np.logaddexp(0, z) - y * z)
    return np.r_[
        len(y), y.sum(), loss, x.T @ (p - y), ((x.T * (p * (1 - p))) @ x).ravel()
    ]


def fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the optimal weights for an in-memory dataset."""
    optimizer = Descent(np.zeros(x.shape[1]), np.zeros(x.shape[1]))
    for _ in range(MAX_STEPS):
        optimizer.observe(compute_loss_sums(x, y, optimizer.trial))
        if optimizer.done:
            break
    return optimizer.trial


def compute_initial_sums(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute sums at zero weights from a quadratic model of the loss around the batch optimum.

    One Newton step on the aggregated sums gives a precision-weighted average of the batch optima.
    This is close to the global optimum and saves most passes over the table.
    """
    batch_weights, n_weights = fit(x, y), x.shape[1]
    sums = compute_loss_sums(x, y, batch_weights)
    sums[3 : 3 + n_weights] -= (
        sums[3 + n_weights :].reshape(n_weights, n_weights) @ batch_weights
    )
    return sums


def compute_partition_sums(
    trials: Mapping[int, tuple[ModelSpec, np.ndarray | None]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each model's partition sums at its trial weights, or initial sums if it has none."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for model_id, (spec, weights) in trials.items():
            x, y = spec.examples(batch)
            if len(y):
                sums = (
                    compute_initial_sums(x, y)
                    if weights is None
                    else compute_loss_sums(x, y, weights)
                )
                totals[model_id] = totals.get(model_id, 0) + sums
    for model_id, sums in totals.items():
        indices = np.arange(len(sums))
        yield pa.record_batch(
            {"problem": np.full(len(sums), model_id), "place": indices, "sum": sums}
        )


def fit_group(spec: ModelSpec, group: pa.Table) -> pa.Table:
    """Fit a small group in memory and return its key and weights."""
    return pa.table({"key": group["key"][:1], "weights": [fit(*spec.examples(group))]})


def compute_chunk_sums(spec: ModelSpec, chunk: pa.Table, trials: pa.Table) -> pa.Table:
    """Compute a chunk's sums at its group's trial weights.

    Return initial sums if the weights are null, and no rows if either table is empty.
    """
    sums = np.zeros(0)
    if chunk.num_rows and trials.num_rows:
        (x, y), weights = spec.examples(chunk), trials["trial"][0].as_py()
        sums = (
            compute_initial_sums(x, y)
            if weights is None
            else compute_loss_sums(x, y, np.array(weights))
        )
    keys = chunk["key"].take(np.zeros(len(sums), int))
    return pa.table({"key": keys, "place": np.arange(len(sums)), "sum": sums})


def step_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Update each group's optimizer state from its ``sums``. Groups without sums have converged."""
    for state in (state for batch in batches for state in batch.to_pylist()):
        sums = np.array(state["sums"] or [])
        if state["trial"] is None:
            optimizer = Descent.opened(sums)
        else:
            iterates = np.array(state["trial"]), np.array(state["accepted"])
            optimizer = Descent(*iterates, state["objective"], state["done"])
            if not optimizer.done:
                optimizer.observe(sums)
        group_fields = {"key": state["key"], "n_chunks": state["n_chunks"]}
        yield pa.RecordBatch.from_pylist([group_fields | vars(optimizer)])
