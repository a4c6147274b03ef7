"""Minimum covariance determinant estimates for each group (Rousseeuw and Van Driessen, 1999).

The estimate is the mean and covariance of that share of a group's points whose covariance has the
smallest determinant. A *concentration step* refits to the points nearest to the last estimate, and
never raises the determinant. Bounded random parts of a group are concentrated first, each inside a
task. Their pooled result then starts the steps over the whole group, which are aggregations.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerward.llm.tables import split_groups
from ledgerward.operators.joins import lookup_join
from ledgerward.workspace import Stored, store

# Squared distances are binned on a log scale, in steps of this fraction, to find the nearest points.
_BIN_WIDTH = 0.02
_ESTIMATE_SCHEMA = "group bigint, n_points double, centre array<double>, whitener array<double>, log_det double, gain double"


@dataclass(frozen=True)
class RobustFitConfig:
    """How to fit. `floors` has, for each coordinate, a standard deviation that is always added.

    They keep the covariance regular where most points agree exactly. The steps end when no group's
    log determinant falls by more than `tolerance`, or after `max_steps`.
    """

    floors: Sequence[float]
    support: float = 0.75
    tolerance: float = 0.01
    max_steps: int = 30
    part_points: int = 20_000


def fit_robust_covariance(points: DataFrame, fit: RobustFitConfig) -> DataFrame:
    """For each `group` of arrays `point`: `n_points`, `centre`, `whitener` and `log_det`.

    Read the estimates with `squared_distance`. `points` is read once for each step, so store it.
    """
    parts = split_groups(points, "group", F.lit(1), fit.part_points, F.col("point"))
    cores = parts.groupBy("group", "part").applyInArrow(
        lambda part: _run_concentration_steps(part, fit),
        "group bigint, n_points double, moments array<double>",
    )
    n_moments = math.comb(len(fit.floors) + 2, 2)
    pooled = cores.groupBy("group").agg(
        F.sum("n_points").alias("n_points"),
        F.expr(
            f"array({', '.join(f'sum(moments[{i}])' for i in range(n_moments))}) AS moments"
        ),
    )

    def estimated(rings: DataFrame) -> Stored:
        groups = rings.groupBy("group")
        return store(
            groups.applyInArrow(
                lambda table: _estimate_group(table, fit), _ESTIMATE_SCHEMA
            )
        )

    estimates = estimated(
        pooled.withColumns({"ring": F.lit(0), "log_det": F.lit(math.inf)})
    )
    terms = ["1D", *(f"point[{i}]" for i in range(len(fit.floors)))]
    sums = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(terms, 2)
    )
    ring = F.floor(F.log1p(squared_mahalanobis(len(fit.floors))) / _BIN_WIDTH).alias(
        "ring"
    )
    for _ in range(fit.max_steps):
        rings = lookup_join(points, estimates, ["group"]).groupBy(
            "group", "log_det", ring
        )
        estimates = estimated(
            rings.agg(
                F.count("*").alias("n_points"), F.expr(f"array({sums}) AS moments")
            )
        )
        if estimates.rows.filter(F.col("gain") > fit.tolerance).isEmpty():
            break
    return estimates.rows.drop("gain")


def squared_mahalanobis(n_coordinates: int) -> Column:
    """The squared Mahalanobis distance of `point` under the estimate in the same row."""
    rows = (
        " + ".join(
            f"whitener[{i * n_coordinates + j}] * (point[{j}] - centre[{j}])"
            for j in range(i + 1)
        )
        for i in range(n_coordinates)
    )
    return F.expr(" + ".join(f"pow({row}, 2)" for row in rows))


def chi_square_quantile(level: float, degrees: int) -> float:
    """By the cube-root approximation of Wilson and Hilferty."""
    return degrees * _wilson_hilferty_normal(degrees).inv_cdf(level) ** 3


def _wilson_hilferty_normal(degrees: int) -> NormalDist:
    variance = 2 / (9 * degrees)
    return NormalDist(1 - variance, math.sqrt(variance))


def _compute_moments(points: np.ndarray) -> np.ndarray:
    """The count, the sums and the sums of products, as the upper triangle of one matrix."""
    extended = np.column_stack([np.ones(len(points)), points])
    return (extended.T @ extended)[np.triu_indices(extended.shape[1])]


def _estimate_from_moments(
    moments: np.ndarray, fit: RobustFitConfig
) -> tuple[np.ndarray, np.ndarray, float]:
    """The centre, the inverse Cholesky factor and the log determinant that moments stand for."""
    size = len(fit.floors)
    upper = np.zeros((size + 1, size + 1))
    upper[np.triu_indices(size + 1)] = moments / moments[0]
    centre = upper[0, 1:]
    products = (upper + np.triu(upper, 1).T)[1:, 1:]
    # Trimming shrinks the covariance of normal data by this factor.
    reach = chi_square_quantile(fit.support, size)
    shrinkage = (
        _wilson_hilferty_normal(size + 2).cdf((reach / (size + 2)) ** (1 / 3))
        / fit.support
    )
    covariance = (products - np.outer(centre, centre)) / shrinkage
    factor = np.linalg.cholesky(covariance + np.diag(np.square(fit.floors)))
    return centre, np.linalg.inv(factor), 2 * np.log(np.diag(factor)).sum()


def _run_concentration_steps(part: pa.Table, fit: RobustFitConfig) -> pa.Table:
    """The moments of the best core that the steps reach from two robust starts."""
    points = np.unique(_to_matrix(part["point"]), axis=0)
    n_core = math.ceil(fit.support * len(points))
    deviations = np.abs(points - np.median(points, axis=0))
    scaled = deviations / (np.median(deviations, axis=0) + fit.floors)
    reached = []
    for distances in (np.square(scaled).sum(axis=1), scaled.max(axis=1)):
        before = math.inf
        for _ in range(fit.max_steps):
            moments = _compute_moments(
                points[np.argpartition(distances, n_core - 1)[:n_core]]
            )
            centre, whitener, log_det = _estimate_from_moments(moments, fit)
            if before - log_det <= fit.tolerance / 10:
                break
            before = log_det
            distances = np.square((points - centre) @ whitener.T).sum(axis=1)
        reached.append((log_det, moments.tolist()))
    _, best = min(reached)
    return pa.table(
        {
            "group": part["group"][:1],
            "n_points": [float(len(points))],
            "moments": [best],
        }
    )


def _estimate_group(rings: pa.Table, fit: RobustFitConfig) -> pa.Table:
    """Fit to the innermost rings that hold the support; the last of them counts in part."""
    rings = rings.sort_by("ring")
    moments = _to_matrix(rings["moments"])
    n_points = float(rings["n_points"].to_numpy().sum())
    counts = moments[:, 0]
    shares = np.clip(
        (fit.support * n_points - (np.cumsum(counts) - counts)) / counts, 0, 1
    )
    centre, whitener, log_det = _estimate_from_moments(shares @ moments, fit)
    estimate = {
        "n_points": n_points,
        "centre": centre,
        "whitener": whitener.ravel(),
        "log_det": log_det,
    }
    gain = rings["log_det"][0].as_py() - log_det
    return pa.Table.from_pylist(
        [{"group": rings["group"][0].as_py(), **estimate, "gain": gain}]
    )


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)
