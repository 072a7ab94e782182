from datetime import date, timedelta
from random import Random

import numpy as np
import pytest

from forecourt.operators.fixed_effects import fit_unit_levels
from tests.building import frame, collect_sorted


def least_squares_levels(
    observations: list[tuple[int, int, float]],
) -> dict[int, float]:
    """Solve for the unit levels of one connected component using its full design matrix."""
    units, days, values = map(np.array, zip(*observations))
    unit_dummies = units[:, None] == np.unique(units)
    day_dummies = days[:, None] == np.unique(days)
    solution = np.linalg.lstsq(
        np.hstack([unit_dummies, day_dummies]).astype(float), values
    )[0]
    unit_effects, day_effects = np.split(solution, [unit_dummies.shape[1]])
    return dict(
        zip(
            np.unique(units).tolist(), unit_effects + (day_dummies @ day_effects).mean()
        )
    )


def test_levels_match_least_squares_solution_per_connected_component(spark):
    rng = Random(4)
    staggered_panel = [(unit, 3 * unit + day) for unit in range(6) for day in range(4)]
    panel_with_gaps = [
        (unit, day) for unit in range(10, 16) for day in rng.sample(range(40, 48), 6)
    ]
    components = [
        [(unit, day, 1.4 + day / 100 + rng.gauss(0, 0.05)) for unit, day in panel]
        for panel in (staggered_panel, panel_with_gaps, [(20, 90)])
    ]
    rows = [
        (unit, date(2025, 1, 1) + timedelta(day), y)
        for unit, day, y in sum(components, [])
    ]
    levels_df = fit_unit_levels(
        frame(spark, rows, "unit bigint, date date, y double"), "unit", "y"
    )
    expected = {
        unit: level
        for c in components
        for unit, level in least_squares_levels(c).items()
    }
    assert dict(collect_sorted(levels_df, "unit", "level")) == pytest.approx(
        expected, abs=1e-9
    )
