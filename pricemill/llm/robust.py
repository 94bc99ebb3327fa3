"""Per-group minimum covariance determinant (MCD) estimation, using only DataFrame operations.

The concentration steps (C-steps) follow Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum
Covariance Determinant Estimator" (1999). As in the regularised variant of Boudt et al. (2020), the
identity is added to every covariance matrix, so a near-constant feature cannot make it singular.
Scale each feature so that a difference of 1 is within normal variation.
"""

import itertools
import math
from collections.abc import Callable
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    struct,
    when,
)

from pricemill.operators.joins import fits_broadcast, compute_salt, salted_join
from pricemill.session import materialize

# Points are aggregated into log-scale distance bins to avoid a sort. This is the number of bins per factor of e.
DISTANCE_BINS_PER_LOG_UNIT = 16
REWEIGHTING_QUANTILE = 0.975


def fit_mcd(
    points: DataFrame,
    dimensions: int,
    support_fraction: float = 0.5,
    num_steps: int = 5,
) -> DataFrame:
    """Estimate ``center``, ``precision`` and ``log_det`` for each ``peers`` group from the feature vectors ``x``.

    Each step refits on the ``support_fraction`` of a group's points that are nearest under the previous fit.
    All groups are fitted together, from two initializations: a ball around the median, and the empirical
    covariance. The fit with the smaller final determinant is selected and refitted once on all its inliers.
    Each step scans all points but shuffles only partial aggregates, so large groups do not cause skew.
    """
    medians = ", ".join(f"median(round(x[{i}], 1))" for i in range(dimensions))
    identity = _build_matrix_sql(dimensions, lambda i, j: f"{int(i == j)}D")
    fits = materialize(
        points.groupBy("peers")
        .agg(expr(f"array({medians}) AS center"))
        .selectExpr(
            "*",
            f"{identity} AS precision",
            "explode(array('median', 'plain')) AS start",
        )
    )
    # Pad the size estimate: as a string, the identity is about a fifth the size of a fitted matrix.
    can_broadcast = fits_broadcast(
        fits.withColumn("precision", array_repeat("precision", 5))
    )

    def refit(
        fits: DataFrame,
        fraction: Column,
        quantile: float,
        max_distance: float = math.inf,
    ) -> DataFrame:
        if can_broadcast:
            joined = points.join(broadcast(fits), "peers")
        else:
            joined = salted_join(points, fits, ["peers"], compute_salt("x"), "inner")
        distances = joined.withColumn(
            "distance", squared_mahalanobis_distance(dimensions)
        )
        return materialize(
            _fit_nearest(
                distances,
                dimensions,
                fraction,
                max_distance,
                _consistency_factor(quantile, dimensions),
            )
        )

    fits = refit(
        fits,
        when(col("start") == "plain", 1.0).otherwise(support_fraction),
        support_fraction,
    )
    for _ in range(num_steps - 1):
        fits = refit(fits, lit(support_fraction), support_fraction)
    best_fits = fits.groupBy("peers").agg(
        F.min(struct("log_det", "start", "center", "precision")).alias("fit")
    )
    inlier_threshold = chi_square_quantile(REWEIGHTING_QUANTILE, dimensions)
    return refit(
        best_fits.select("peers", "fit.*"),
        lit(support_fraction),
        REWEIGHTING_QUANTILE,
        inlier_threshold,
    ).drop("start")


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``x`` from ``center`` under ``precision``."""
    terms = (
        f"{1 + (i != j)} * precision[{i}][{j}] * (x[{i}] - center[{i}]) * (x[{j}] - center[{j}])"
        for i, j in _upper_triangle_indices(dimensions)
    )
    return expr(f"greatest({' + '.join(terms)}, 0D)")


def chi_square_quantile(probability: float, dof: int) -> float:
    """Approximate the chi-square quantile for ``dof`` degrees of freedom with the Wilson-Hilferty transformation."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof)))


def _consistency_factor(fraction: float, dimensions: int) -> float:
    """Return the factor that scales the covariance of a normal sample's central ``fraction`` to the full covariance."""
    cutoff = chi_square_quantile(fraction, dimensions)
    return fraction / _wilson_hilferty_distribution(dimensions + 2).cdf(
        math.cbrt(cutoff / (dimensions + 2))
    )


def _fit_nearest(
    distances: DataFrame,
    dimensions: int,
    fraction: Column,
    max_distance: float,
    scale: float,
) -> DataFrame:
    """Fit each group on its nearest ``fraction`` of points, plus any others within ``max_distance`` if it is finite."""
    moments = {"n": "1D"} | {f"s{i}": f"x[{i}]" for i in range(dimensions)}
    moments |= {
        f"s{i}_{j}": f"x[{i}] * x[{j}]" for i, j in _upper_triangle_indices(dimensions)
    }
    bins = distances.groupBy(
        "peers", "start", _distance_bin(col("distance")).alias("shell")
    ).agg(*(expr(f"sum({term}) AS {name}") for name, term in moments.items()))
    group_window = Window.partitionBy("peers", "start")
    remaining = (
        fraction * F.sum("n").over(group_window)
        - F.sum("n").over(group_window.orderBy("shell"))
        + col("n")
    )
    # The bin that straddles the cutoff gets a fractional weight, which also handles ties.
    weight = least(greatest(remaining / col("n"), lit(0.0)), lit(1.0))
    if math.isfinite(max_distance):
        weight = when(col("shell") <= _distance_bin(lit(max_distance)), 1.0).otherwise(
            weight
        )
    means = (
        bins.withColumn("weight", weight)
        .groupBy("peers", "start")
        .agg(
            *(
                expr(f"sum(weight * {name}) / sum(weight * n) AS {name}")
                for name in moments
            )
        )
    )
    covariance = _build_matrix_sql(
        dimensions,
        lambda i, j: f"{scale}D * (s{min(i, j)}_{max(i, j)} - s{i} * s{j}) + {int(i == j)}",
    )
    center = array(*(f"s{i}" for i in range(dimensions))).alias("center")
    inverted = means.select(
        "peers",
        "start",
        center,
        _invert_matrix(covariance, dimensions).alias("inverse"),
    )
    return inverted.selectExpr(
        "peers", "start", "center", "inverse.m AS precision", "inverse.log_det"
    )


def _invert_matrix(matrix_sql: str, dimensions: int) -> Column:
    """Invert a matrix by in-place Gauss-Jordan elimination. Positive definite matrices need no pivoting."""
    return expr(f"""
        aggregate(
            sequence(0, {dimensions - 1}),
            named_struct('m', {matrix_sql}, 'log_det', 0D),
            (s, k) -> named_struct(
                'm', transform(s.m, (line, i) -> transform(line, (v, j) -> CASE
                    WHEN i = k AND j = k THEN 1 / v
                    WHEN i = k THEN v / s.m[k][k]
                    WHEN j = k THEN -v / s.m[k][k]
                    ELSE v - line[k] * s.m[k][j] / s.m[k][k]
                END)),
                'log_det', s.log_det + ln(s.m[k][k])))
    """)


def _distance_bin(distance: Column) -> Column:
    return floor(DISTANCE_BINS_PER_LOG_UNIT * log(distance + 1e-3))


def _upper_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    return list(itertools.combinations_with_replacement(range(dimensions), 2))


def _build_matrix_sql(dimensions: int, entry_sql: Callable[[int, int], str]) -> str:
    rows = (
        f"array({', '.join(entry_sql(i, j) for j in range(dimensions))})"
        for i in range(dimensions)
    )
    return f"array({', '.join(rows)})"
