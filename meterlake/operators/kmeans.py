"""k-means with multiple restarts that share each pass over the data.

MLlib's k-means uses one initialization per fit, which depends on how the input is partitioned.
Here all restarts run together, sampling is driven by hashes of the IDs, and the lowest-cost result
is kept. Only the centres (``restarts * k`` vectors) are collected to the driver.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Centres = list[list[float]]

_MIN_IMPROVEMENT = 0.002
# Floating-point sums vary slightly with row order. Rounding keeps results reproducible.
_DIGITS = 10
_DISTANCES = """transform(centres, centre ->
    aggregate(zip_with(point, centre, (a, b) -> (a - b) * (a - b)), 0d, (sum, x) -> sum + x))"""


def k_means(points: DataFrame, k: int, restarts: int = 16) -> DataFrame:
    """Add a ``cluster`` number to rows with a unique ``id`` and a ``point`` (array of doubles).

    Produces ``k`` non-empty clusters, or one per distinct point if there are fewer than ``k``.
    ``points`` is scanned once per pass and should be checkpointed.
    """
    trials = _init_centres(points, k, restarts)
    best_centres, best_cost = trials[0], math.inf
    # The loop terminates because every pass but the last must cut the cost by a minimum fraction.
    while best_centres:
        results = _lloyd_pass(points, trials)
        cost, centres, _ = min(results, default=(math.inf, best_centres, best_centres))
        converged = cost >= best_cost * (1 - _MIN_IMPROVEMENT)
        if cost < best_cost:
            best_centres, best_cost = centres, cost
        if converged:
            break
        trials = [means for _, _, means in results]
    return _assign(points, [best_centres]).select(*points.columns, "cluster")


def _assign(points: DataFrame, trials: list[Centres]) -> DataFrame:
    """Return one row per point and trial, with the nearest ``cluster`` and squared ``distance``."""
    trial_centres = F.from_json(
        F.lit(json.dumps(trials)), "array<array<array<double>>>"
    )
    return (
        points.select("*", F.posexplode(trial_centres).alias("trial", "centres"))
        .withColumn("distances", F.expr(_DISTANCES))
        .selectExpr(
            "*",
            "array_min(distances) AS distance",
            "array_position(distances, array_min(distances)) AS cluster",
        )
    )


def _init_centres(points: DataFrame, k: int, restarts: int) -> list[Centres]:
    """Initialize centres with k-means++, sampling points in proportion to squared distance."""
    trials: list[Centres] = [[] for _ in range(restarts)]
    for step in range(k):
        # Weighted sampling: divide an exponential variate by each weight and take the minimum.
        uniform = (F.pmod(F.xxhash64("id", "trial", F.lit(step)), 2**52) + 1) / 2**52
        sample_key = F.try_divide(-F.log(uniform), F.coalesce("distance", F.lit(1.0)))
        sampled = (
            _assign(points, trials).groupBy("trial").agg(F.min_by("point", sample_key))
        )
        for trial, point in sampled.collect():
            if point is not None:
                trials[trial].append(point)
    return trials


def _lloyd_pass(
    points: DataFrame, trials: list[Centres]
) -> list[tuple[float, Centres, Centres]]:
    """Run one Lloyd iteration. Return (cost, centres, means) per trial with no empty cluster."""
    mean_exprs = ", ".join(
        f"round(avg(point[{i}]), {_DIGITS})" for i in range(len(trials[0][0]))
    )
    clusters = (
        _assign(points, trials)
        .groupBy("trial", "cluster")
        .agg(F.round(F.sum("distance"), _DIGITS), F.expr(f"array({mean_exprs})"))
    )
    costs = defaultdict(float)
    means = defaultdict(list)
    for trial, _, cost, mean in sorted(clusters.collect()):
        costs[trial] += cost
        means[trial].append(mean)
    return [
        (costs[t], trials[t], means[t])
        for t in means
        if len(means[t]) == len(trials[t])
    ]
