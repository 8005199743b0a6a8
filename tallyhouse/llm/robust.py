"""Minimum covariance determinant estimates for any number of groups at once, as aggregations.

The method is FAST-MCD (Rousseeuw and Van Driessen, 1999) from a start at the medians. A
concentration step keeps the half of a group that lies nearest to the current estimate and takes
its mean and covariance, which lowers the determinant. Here a step is one scan: moments are summed
per narrow shell of distance on the map side, and the shells are then added up from the center
outwards. So no task sorts or holds a group, and the estimates stay a table however many there are.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    transform,
)

from tallyhouse.llm.frames import stored

# An estimate has under 1 KB, and no more than this many are ever broadcast.
BROADCAST_GROUPS = 10_000

_SHELLS_PER_DOUBLING = 16
_REWEIGHTING_QUANTILE = 0.975


def chi_square_quantile(share: float, dimensions: int) -> float:
    """The squared distance within which this share of normal data lies, by the Wilson-Hilferty rule."""
    return dimensions * _wilson_hilferty_distribution(dimensions).inv_cdf(share) ** 3


def _wilson_hilferty_distribution(dimensions: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * dimensions), math.sqrt(2 / (9 * dimensions)))


def _consistency_factor(share: float, dimensions: int) -> float:
    """By how much the covariance of the innermost `share` of normal data falls short of the whole's."""
    edge = chi_square_quantile(share, dimensions)
    return share / _wilson_hilferty_distribution(dimensions + 2).cdf(
        (edge / (dimensions + 2)) ** (1 / 3)
    )


def fit_minimum_covariance(
    points: DataFrame,
    least_spreads: Sequence[float],
    tolerance: float = 0.01,
    most_steps: int = 20,
) -> DataFrame:
    """Per `group` of `points`: its `members`, and the robust `center` and `precision` of its `vector`s.

    The squares of `least_spreads` are added to the covariance's diagonal, so it can be inverted
    even where most points agree in a coordinate. Steps end once no group's log-determinant falls
    by more than `tolerance`. The estimate is then taken again from all points that it finds regular.
    """
    dimensions = len(least_spreads)
    medians = ", ".join(
        f"percentile_approx(round(vector[{axis}], 2), 0.5)"
        for axis in range(dimensions)
    )
    start = points.groupBy("group").agg(
        count("*").alias("members"), expr(f"array({medians})").alias("center")
    )
    start = start.withColumn("covariance", array_repeat(lit(0.0), dimensions**2))
    estimates = stored(
        _invert_covariance(start, least_spreads).withColumn(
            "log_determinant", lit(math.inf)
        )
    )

    for _ in range(most_steps):
        nearest_half = _aggregate_nearest_half(
            with_distances(points, estimates, dimensions), dimensions
        )
        estimates = stored(_estimate_from_moments(nearest_half, 0.5, least_spreads))
        if estimates.filter(
            col("earlier_log_determinant") - col("log_determinant") > tolerance
        ).isEmpty():
            break

    regular = col("squared_distance") <= chi_square_quantile(
        _REWEIGHTING_QUANTILE, dimensions
    )
    moments = _aggregate_moments(
        with_distances(points, estimates, dimensions).filter(regular), dimensions
    )
    return stored(_estimate_from_moments(moments, _REWEIGHTING_QUANTILE, least_spreads))


def with_distances(
    points: DataFrame, estimates: DataFrame, dimensions: int
) -> DataFrame:
    """Join each point to its group's estimate and add its `squared_distance`, in Mahalanobis's sense.

    The estimates of the largest groups are broadcast. Any others are joined by a shuffle, which is
    even, since none of them can hold more than one in `BROADCAST_GROUPS` of the members.
    """
    groups, members = estimates.agg(count("*"), F.sum("members")).first()
    if groups <= BROADCAST_GROUPS:
        joined = points.join(broadcast(estimates), "group")
    else:
        is_large = col("members") > members / BROADCAST_GROUPS
        large = broadcast(estimates.filter(is_large))
        in_small_groups = points.join(large, "group", "left_anti").join(
            estimates.filter(~is_large), "group"
        )
        joined = points.join(large, "group").unionByName(in_small_groups)

    offsets = {
        f"offset_{axis}": expr(f"vector[{axis}] - center[{axis}]")
        for axis in range(dimensions)
    }
    terms = (
        f"{1 if row == column else 2} * precision[{row * dimensions + column}] * offset_{row} * offset_{column}"
        for row, column in _upper_triangle_indices(dimensions)
    )
    return (
        joined.withColumns(offsets)
        .withColumn("squared_distance", expr(" + ".join(terms)))
        .drop(*offsets)
    )


def _upper_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dimensions), 2))


def _moment_expressions(dimensions: int) -> dict[str, str]:
    """What is summed over a set of points to know its size, mean and covariance."""
    return {
        "weight": "1D",
        **{f"sum_{axis}": f"vector[{axis}]" for axis in range(dimensions)},
        **{
            f"sum_{row}_{column}": f"vector[{row}] * vector[{column}]"
            for row, column in _upper_triangle_indices(dimensions)
        },
    }


def _aggregate_moments(points: DataFrame, dimensions: int, *finer: str) -> DataFrame:
    sums = (
        expr(f"sum({summand}) AS {name}")
        for name, summand in _moment_expressions(dimensions).items()
    )
    return points.groupBy("group", "members", "log_determinant", *finer).agg(*sums)


def _aggregate_nearest_half(points: DataFrame, dimensions: int) -> DataFrame:
    """The moments of each group's nearest half. The shell in which that half ends counts in part."""
    shell = floor(log2(greatest("squared_distance", lit(1e-9))) * _SHELLS_PER_DOUBLING)
    shells = _aggregate_moments(points.withColumn("shell", shell), dimensions, "shell")
    half = floor((col("members") + dimensions + 1) / 2)
    nearer = F.sum("weight").over(Window.partitionBy("group").orderBy("shell")) - col(
        "weight"
    )
    taken = shells.withColumn(
        "taken", least((half - nearer) / col("weight"), lit(1.0))
    ).filter("taken > 0")
    sums = (
        expr(f"sum(taken * {name}) AS {name}")
        for name in _moment_expressions(dimensions)
    )
    return taken.groupBy("group", "members", "log_determinant").agg(*sums)


def _estimate_from_moments(
    moments: DataFrame, share: float, least_spreads: Sequence[float]
) -> DataFrame:
    """The estimates that follow from the moments of the innermost `share` of each group."""
    axes = range(len(least_spreads))
    factor = _consistency_factor(share, len(axes))
    center = ", ".join(f"sum_{axis} / weight" for axis in axes)
    covariance = ", ".join(
        f"{factor}D * (sum_{min(row, column)}_{max(row, column)} - sum_{row} * sum_{column} / weight) / weight"
        for row in axes
        for column in axes
    )
    columns = (f"array({center}) AS center", f"array({covariance}) AS covariance")
    estimates = moments.selectExpr(
        "group", "members", "log_determinant AS earlier_log_determinant", *columns
    )
    return _invert_covariance(estimates, least_spreads)


def _invert_covariance(
    estimates: DataFrame, least_spreads: Sequence[float]
) -> DataFrame:
    """Replace `covariance`, a matrix by rows, by the `precision` and `log_determinant` of its regularized form.

    Sweeping a matrix on each of its pivots leaves minus its inverse, and the product of the
    pivots is its determinant.
    """
    size = len(least_spreads)
    ridge = "array(" + ", ".join(f"{spread**2}D" for spread in least_spreads) + ")"
    row = f"int(cell DIV {size})"
    column = f"cell % {size}"
    pivot = f"state.matrix[axis * {size + 1}]"
    swept = f"""
        aggregate(
            sequence(0, {size - 1}),
            struct(
                transform(covariance, (value, cell) -> value + if({row} = {column}, {ridge}[{row}], 0D)) AS matrix,
                0D AS log_determinant),
            (state, axis) -> struct(
                transform(state.matrix, (value, cell) -> CASE
                    WHEN {row} = axis AND {column} = axis THEN -1 / value
                    WHEN {row} = axis OR {column} = axis THEN value / {pivot}
                    ELSE value - state.matrix[{row} * {size} + axis] * state.matrix[axis * {size} + {column}] / {pivot}
                END) AS matrix,
                state.log_determinant + ln({pivot}) AS log_determinant))"""
    inverse = {
        "precision": transform("swept.matrix", lambda value: -value),
        "log_determinant": col("swept.log_determinant"),
    }
    return (
        estimates.withColumn("swept", expr(swept))
        .withColumns(inverse)
        .drop("swept", "covariance")
    )
