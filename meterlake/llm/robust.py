"""Robust Mahalanobis distances using minimum covariance determinant (MCD), in pure Spark SQL.

A group's MCD estimate is the mean and covariance of the fixed-size subset of rows with the smallest
covariance determinant, which makes it robust to outliers. It is computed with concentration steps
(C-steps; Rousseeuw and Van Driessen, 1999): keep the rows closest to the current estimate and
refit on them. All groups iterate together from two initial estimates each, and every step uses
all rows.

Each step aggregates moments by group and narrow distance bucket (``ring``), then selects buckets
in order of increasing distance. No group's rows are ever sorted or collected, regardless of size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from meterlake.llm.staging import lookup_join
from meterlake.session import materialize

_RINGS_PER_DOUBLING = 16
_MIN_GAIN = 1e-2
# Each estimate is a few hundred bytes, so this caps the broadcast at tens of megabytes.
_MAX_BROADCAST_ESTIMATES = 50_000


@dataclass(frozen=True)
class Estimates:
    """A table of ``count`` rows with each group's ``center`` and covariance Cholesky factor."""

    table: DataFrame
    count: int
    dimensions: int

    def attach(
        self, df: DataFrame, join_key: str, *columns: str, how: str = "inner"
    ) -> DataFrame:
        """Join SQL expressions over the estimates to ``df``, matching ``join_key`` to ``group``."""
        lookup = self.table.selectExpr(f"group AS {join_key}", *columns)
        return lookup_join(
            df, lookup, join_key, how, small=self.count <= _MAX_BROADCAST_ESTIMATES
        )

    def distances(
        self, points: DataFrame, *columns: str, how: str = "inner"
    ) -> DataFrame:
        """Add the squared Mahalanobis ``distance`` from each ``x`` to its ``group`` estimate."""
        axes, z_exprs = range(self.dimensions), []
        for i in axes:
            prior_terms = "".join(
                f" - factor[{_tril_index(i, j)}] * z{j}" for j in range(i)
            )
            z_exprs.append(
                f"(x[{i}] - center[{i}]{prior_terms}) / factor[{_tril_index(i, i)}] AS z{i}"
            )
        squared_norm = " + ".join(f"z{i} * z{i}" for i in axes)
        return (
            self.attach(points, "group", "center", "factor", *columns, how=how)
            .selectExpr("*", *z_exprs)
            .selectExpr(*points.columns, *columns, f"{squared_norm} AS distance")
        )


@dataclass(frozen=True)
class MinimumCovarianceDeterminant:
    """MCD estimator for points with one dimension per entry in ``floors``.

    Each dimension's variance is regularised by adding the square of its floor. Otherwise, a mostly
    constant dimension would make the covariance singular and flag any other value as an outlier.
    ``support`` is the fraction of rows used for each estimate.
    """

    floors: Sequence[float]
    support: float = 0.6

    def __post_init__(self):
        if min(self.floors) <= 0 or not 0.5 <= self.support < 1:
            raise ValueError(
                "Floors must be positive, and the support from 0.5 to below 1."
            )

    def fit(self, points: DataFrame) -> Estimates:
        """Fit an estimate for each ``group`` in ``points``, reading the ``x`` arrays once per step.

        Each run converges when its determinant stops decreasing, which the floors guarantee. If
        many points may be identical, include a row id column so they can be spread across tasks.
        """
        state, num_rows, num_active = self._store(self._starts(points))
        while num_active:
            active = Estimates(state.filter("moving"), num_active, len(self.floors))
            updated = self._concentrate(active.distances(points, "start", "log_det"))
            state, num_rows, num_active = self._store(
                updated.unionByName(state.filter("NOT moving"))
            )
        best = F.min_by(
            F.struct("center", "factor", "log_det"), F.struct("log_det", "start")
        )
        best_estimates = (
            state.groupBy("group").agg(best.alias("best")).select("group", "best.*")
        )
        return Estimates(materialize(best_estimates), num_rows // 2, len(self.floors))

    @property
    def _cells(self) -> list[tuple[int, int]]:
        return [(i, j) for i in range(len(self.floors)) for j in range(i + 1)]

    def _starts(self, points: DataFrame) -> DataFrame:
        """Return two initial estimates per group.

        One is the empirical mean and covariance. The other is the coordinate-wise median with a
        diagonal covariance given by the floors.
        """
        axes = range(len(self.floors))
        means = ", ".join(f"avg(x[{i}])" for i in axes)
        medians = ", ".join(f"approx_percentile(x[{i}], 0.5, 1000)" for i in axes)
        covariances = ", ".join(f"covar_pop(x[{i}], x[{j}])" for i, j in self._cells)
        summary = points.groupBy("group").agg(
            F.expr(f"array({means}) AS mean"),
            F.expr(f"array({medians}) AS median"),
            F.expr(f"array({covariances}) AS plain"),
        )
        stack_expr = (
            "stack(2, 0, mean, plain, 1, median, transform(plain, cell -> 0 * cell))"
        )
        return self._factorise(
            summary.selectExpr(
                "group",
                f"{stack_expr} AS (start, center, covariance)",
                "double('inf') AS before",
            )
        )

    def _concentrate(self, distances: DataFrame) -> DataFrame:
        axes = range(len(self.floors))
        moments = {"n": "1", **{f"s{i}": f"x[{i}]" for i in axes}}
        moments |= {f"s{i}_{j}": f"x[{i}] * x[{j}]" for i, j in self._cells}
        bucket = F.floor(F.log2(F.col("distance") + 1e-6) * _RINGS_PER_DOUBLING).alias(
            "ring"
        )
        buckets = distances.groupBy(
            "group", "start", F.col("log_det").alias("before"), bucket
        ).agg(*(F.expr(f"sum({term}) AS {name}") for name, term in moments.items()))
        # Weight the boundary bucket by the fraction needed to reach the support size.
        support_size = (
            f"ceil({self.support}d * sum(n) OVER (PARTITION BY group, start))"
        )
        preceding_count = "(sum(n) OVER (PARTITION BY group, start ORDER BY ring) - n)"
        support_moments = (
            buckets.selectExpr(
                "*", f"least(1d, ({support_size} - {preceding_count}) / n) AS weight"
            )
            .filter("weight > 0")
            .groupBy("group", "start", "before")
            .agg(*(F.expr(f"sum(weight * {name}) AS {name}") for name in moments))
        )
        # Trimming the tails shrinks the covariance of normal data by a known factor; correct it.
        cutoff = chi_square_quantile(self.support, len(axes))
        correction = self.support / chi_square_cdf(cutoff, len(axes) + 2)
        center = ", ".join(f"s{i} / n" for i in axes)
        covariances = ", ".join(
            f"{correction}d * (s{i}_{j} - s{i} * s{j} / n) / n" for i, j in self._cells
        )
        exprs = (f"array({center}) AS center", f"array({covariances}) AS covariance")
        return self._factorise(
            support_moments.selectExpr("group", "start", "before", *exprs)
        )

    def _factorise(self, estimates: DataFrame) -> DataFrame:
        cholesky_exprs = []
        for i, j in self._cells:
            residual = f"covariance[{_tril_index(i, j)}]"
            residual += "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))
            value = (
                f"sqrt({self.floors[i] ** 2}d + {residual})"
                if i == j
                else f"({residual}) / l{j}_{j}"
            )
            cholesky_exprs.append(f"{value} AS l{i}_{j}")
        factor = ", ".join(f"l{i}_{j}" for i, j in self._cells)
        log_det = " + ".join(f"2 * ln(l{i}_{i})" for i in range(len(self.floors)))
        return estimates.selectExpr("*", *cholesky_exprs).selectExpr(
            "group",
            "start",
            "center",
            f"array({factor}) AS factor",
            f"{log_det} AS log_det",
            f"before - ({log_det}) > {_MIN_GAIN}d AS moving",
        )

    @staticmethod
    def _store(state: DataFrame) -> tuple[DataFrame, int, int]:
        observation = Observation()
        metrics = F.count("*").alias("count"), F.count_if("moving").alias("moving")
        materialized = materialize(state.observe(observation, *metrics))
        return materialized, observation.get["count"], observation.get["moving"]


def chi_square_cdf(value: float, dimensions: int) -> float:
    """Return the chi-square CDF at ``value`` with ``dimensions`` degrees of freedom."""
    shape, half_value = dimensions / 2, value / 2
    indices = range(100 + 2 * int(value))
    log_terms = (
        (shape + k) * math.log(half_value) - half_value - math.lgamma(shape + k + 1)
        for k in indices
    )
    return math.fsum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, dimensions: int) -> float:
    """Invert :func:`chi_square_cdf` by bisection."""
    low, high = 0.0, 100.0 + 10 * dimensions
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dimensions) < probability else (low, mid)
        )
    return high


def _tril_index(row: int, column: int) -> int:
    """Return an entry's index in a lower-triangular matrix packed in row-major order."""
    return row * (row + 1) // 2 + column
