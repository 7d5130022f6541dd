"""The ``duels`` grid approximation for normal-sized races, run on executors over Arrow tables."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_bucket_wins(
    starts: pa.Table, drivers: pa.Table, spacing: float, use_nearest: bool
) -> pa.Table:
    """Compute each driver's ``expected_wins`` and ``variance`` over a bucket of complete races."""
    driver_idx = np.asarray(
        pc.index_in(starts["driver_id"], drivers["driver_id"].combine_chunks())
    )
    strengths = np.asarray(drivers["strength"])[driver_idx]
    race_ids, finish_ranks = (
        np.asarray(pc.rank(starts[name], tiebreaker="dense"), np.int64)
        for name in ("sked_id", "finish_pos")
    )
    _, tie_ids, tie_sizes = np.unique(
        race_ids * len(driver_idx) + finish_ranks,
        return_inverse=True,
        return_counts=True,
    )
    sums = _compute_field_wins(race_ids, strengths, spacing, use_nearest)
    if (is_tied := tie_sizes[tie_ids] > 1).any():
        sums[:, is_tied] -= _compute_field_wins(
            tie_ids[is_tied], strengths[is_tied], spacing, use_nearest
        )
    totals = [np.bincount(driver_idx, values, drivers.num_rows) for values in sums]
    return pa.table(
        [drivers["driver_id"], *totals], ["driver_id", "expected_wins", "variance"]
    )


def _compute_field_wins(
    field_ids: np.ndarray, strengths: np.ndarray, spacing: float, use_nearest: bool
) -> np.ndarray:
    """Compute each driver's expected wins and variance against their field's grid points."""
    grid_pos = strengths / spacing
    points = np.floor(grid_pos).astype(np.int64)[:, None] + [-1, 0, 1, 2]
    distance = np.abs(grid_pos[:, None] - points)
    third_factor = np.where(distance < 1, (1 + distance) / 2, (3 - distance) / 6)
    min_point = points.min()
    width = np.ptp(points) + 1
    cells, cell_idx = np.unique(
        field_ids[:, None] * width + points - min_point, return_inverse=True
    )
    density = np.bincount(
        cell_idx.ravel(), ((1 - distance) * (2 - distance) * third_factor).ravel()
    )
    cell_strengths = (cells % width + min_point) * spacing
    start, end = np.searchsorted(cells, [field_ids * width, (field_ids + 1) * width])
    eval_points = np.floor(grid_pos + 0.5) * spacing if use_nearest else strengths
    sums = np.zeros((2, len(field_ids)))
    for i in range((end - start).max()):
        rows = np.flatnonzero(start + i < end)
        opponent_idx = start[rows] + i
        offset = strengths[rows] - eval_points[rows]
        p = (1 + np.tanh((eval_points[rows] - cell_strengths[opponent_idx]) / 2)) / 2
        slope = density[opponent_idx] * p * (1 - p)
        taylor = offset * (
            1 + offset / 2 * (1 - 2 * p + offset / 3 * (1 - 6 * p * (1 - p)))
        )
        sums[:, rows] += density[opponent_idx] * p + slope * taylor, slope
    return sums
