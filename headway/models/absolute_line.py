"""Least absolute deviations (LAD) regression using a cutting-plane method.

The mean absolute error (MAE) is convex in the intercept and slope. One aggregation computes its value and
gradient for many trial lines, and each trial excludes a half-plane of parameters that cannot do better. Once
the search region is empty, the best trial is guaranteed to be within the tolerance of the optimum.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.models.line import Line
from headway.sources.workspace import cached

TRIALS_PER_PASS = 32

# In the normalized units of `_minimize_mae`, any line outside these bounds is worse than the initial line.
_INITIAL_SEARCH_REGION = [(-2.0, -4.0), (2.0, -4.0), (2.0, 4.0), (-2.0, 4.0)]


def fit_lad_regression(
    df: DataFrame, x: str, y: str, initial: Line, tolerance: float = 1e-4
) -> Line:
    """Refine the ``initial`` line until its MAE is within a relative ``tolerance`` of the minimum."""
    residual = F.col(y) - initial.at(x)
    x_mean, initial_mae = df.agg(F.avg(x), F.avg(F.abs(residual))).first()
    if not initial_mae:
        return initial
    x_spread, is_constant = df.agg(
        F.avg(F.abs(F.col(x) - x_mean)), F.min(x) == F.max(x)
    ).first()
    x_scale = 0.0 if is_constant or not x_spread else 1 / x_spread
    points = df.groupBy(
        ((F.col(x) - x_mean) * x_scale).alias("lever"),
        (residual / initial_mae).alias("residual"),
    )
    with cached(
        points.agg((F.count("*") / initial.rows_seen).alias("weight"))
    ) as weighted_points:
        scaled_intercept, scaled_slope = _minimize_mae(weighted_points, tolerance)
    slope_delta = scaled_slope * initial_mae * x_scale
    return Line(
        initial.rows_seen,
        initial.slope + slope_delta,
        initial.intercept + scaled_intercept * initial_mae - slope_delta * x_mean,
    )


def _minimize_mae(points: DataFrame, tolerance: float) -> list[float]:
    """Return the intercept and slope that minimize the mean of ``|residual - intercept - slope * lever|``.

    Both columns have a mean absolute value of 1 and the feature ``lever`` is centred, so the MAE at the origin is 1.
    """
    rng = np.random.default_rng(0)
    region = np.array(_INITIAL_SEARCH_REGION)
    best_trial = np.zeros(2)
    best_mae = 1.0
    cuts = []
    while len(region):
        trials = rng.dirichlet(np.full(len(region), 0.5), TRIALS_PER_PASS) @ region
        for trial, (mae, *gradient) in zip(
            trials, _evaluate_trials(points, trials), strict=True
        ):
            cuts.append((trial, mae, np.array(gradient)))
            if mae < best_mae:
                best_trial, best_mae = trial, mae
        for trial, mae, gradient in cuts:
            region = _clip_polygon(
                region, mae + (region - trial) @ gradient - best_mae * (1 - tolerance)
            )
    return best_trial.tolist()


def _evaluate_trials(
    points: DataFrame, trials: np.ndarray
) -> list[tuple[float, float, float]]:
    """Return each trial line's MAE and its derivatives with respect to the intercept and slope."""
    error = F.col("line")[0] + F.col("line")[1] * F.col("lever") - F.col("residual")
    weighted_sign = F.col("weight") * F.signum(error)
    trial_metrics = (
        points.select("*", F.posexplode(F.lit(trials.tolist())).alias("trial", "line"))
        .groupBy("trial")
        .agg(
            F.sum(weighted_sign * error),
            F.sum(weighted_sign),
            F.sum(weighted_sign * F.col("lever")),
        )
    )
    return [row[1:] for row in sorted(trial_metrics.collect())]


def _clip_polygon(polygon: np.ndarray, vertex_values: np.ndarray) -> np.ndarray:
    """Clip a convex ``polygon`` to the region where a linear function, given by its ``vertex_values``, is negative."""
    vertices = []
    for index, vertex in enumerate(polygon):
        previous = vertex_values[index - 1]
        current = vertex_values[index]
        if (previous < 0) != (current < 0):
            vertices.append(
                vertex + (polygon[index - 1] - vertex) * current / (current - previous)
            )
        if current < 0:
            vertices.append(vertex)
    return np.array(vertices).reshape(-1, 2)
