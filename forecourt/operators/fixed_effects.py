"""Two-way fixed effects on an unbalanced daily panel.

Each value is modelled as a unit level plus a date effect, fitted by least squares. Eliminating
the levels leaves a linear system with one unknown per date, solved by conjugate gradients.
Each matrix-vector product is one Spark aggregation over the units; the driver holds only
vectors with one element per calendar day.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.sources.scratch import materialize

# Convergence threshold for the root mean square of the per-date mean residuals.
_TOLERANCE = 1e-12
# Exact arithmetic needs at most one iteration per date. Rounding errors can require more.
_MAX_STEPS_PER_DATE = 10


def fit_unit_levels(panel: DataFrame, unit_column: str, value_column: str) -> DataFrame:
    """Return each unit's observation ``count``, ``mean`` and fitted ``level``.

    ``panel`` has one row per unit and ``date``. The date effects average zero over the observations
    of each group of units connected through shared dates.
    """
    observation = F.struct(
        F.unix_date("date").alias("day"), F.col(value_column).cast("double").alias("y")
    )
    units = materialize(
        panel.groupBy(unit_column)
        .agg(
            F.sort_array(F.collect_list(observation)).alias("readings"),
            F.avg(F.col(value_column).cast("double")).alias("mean"),
        )
        .select(
            unit_column,
            "mean",
            F.col("readings.day").alias("days"),
            F.col("readings.y").alias("ys"),
        )
    )
    daily_stats = (
        units.select("mean", F.inline(F.arrays_zip("days", "ys")).alias("day", "y"))
        .groupBy("day")
        .agg(F.count("*"), F.sum(F.col("y") - F.col("mean")))
        .collect()
    )
    mean_date_effect = F.lit(0.0)
    if daily_stats:
        days, counts, deviations = map(np.array, zip(*sorted(daily_stats)))
        # Units with the same reporting dates contribute identical terms, so compute those once.
        date_patterns = materialize(units.groupBy("days").count())

        def matvec(effects: np.ndarray) -> np.ndarray:
            absorbed = (
                date_patterns.withColumn(
                    "absorbed", F.col("count") * _mean_effect(days, effects)
                )
                .select(F.explode("days").alias("day"), "absorbed")
                .groupBy("day")
                .sum("absorbed")
            )
            return counts * effects - np.array(
                [total for _, total in sorted(absorbed.collect())]
            )

        mean_date_effect = _mean_effect(
            days, _conjugate_gradients(matvec, deviations, counts)
        )
    return units.select(
        unit_column,
        F.size("days").cast("bigint").alias("count"),
        "mean",
        (F.col("mean") - mean_date_effect).alias("level"),
    )


def _mean_effect(days: np.ndarray, effects: np.ndarray) -> Column:
    """Return the mean date effect over each row's ``days``."""
    effects_by_offset = np.zeros(days[-1] - days[0] + 1)
    effects_by_offset[days - days[0]] = effects
    # Pass one string for Spark to constant-fold; array literals reach the JVM element by element.
    lookup = F.split(F.lit(",".join(map(str, effects_by_offset))), ",").cast(
        "array<double>"
    )
    total = F.aggregate(
        "days", F.lit(0.0), lambda acc, day: acc + lookup[day - int(days[0])]
    )
    return total / F.size("days")


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` using ``weights`` as a diagonal preconditioner.

    The system is singular: each connected group is determined only up to a constant. Starting from
    zero, every iteration keeps each group's weighted mean at zero, so the groups need not be known.
    """
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / weights
    error = residual @ direction
    for _ in range(_MAX_STEPS_PER_DATE * len(rhs)):
        if error <= _TOLERANCE**2 * weights.sum():
            return solution
        matrix_product = matvec(direction)
        step_size = error / (direction @ matrix_product)
        solution = solution + step_size * direction
        residual = residual - step_size * matrix_product
        previous_error = error
        error = residual @ (residual / weights)
        direction = residual / weights + error / previous_error * direction
    raise ArithmeticError("The date effects did not converge")
