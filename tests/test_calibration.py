from __future__ import annotations

import math

import numpy as np
import pytest

from crashlens.models.calibration import fit_calibration, apply_calibration
from crashlens.sources.tables import create_local_table, table
from tests.support import sorted_rows


def test_calibration_matches_hand_computed_values(spark):
    train_rows = [
        (1.0, 0),
        (2.0, 1),
        (3.0, 0),
        (3.0, 0),
        (5.0, 1),
        (9.0, None),
        (math.inf, 0),
    ]
    calibration = fit_calibration(
        create_local_table(spark, train_rows, "margin double, label int").selectExpr(
            "*", "'m' AS model"
        )
    )
    expected_risks = {
        0.0: 0,
        1.5: 1 / 6,
        2.0: 1 / 3,
        2.5: 1 / 3,
        4.0: 2 / 3,
        5.0: 1,
        7.0: 1,
    }
    expected_risks |= {math.nan: None, math.inf: None, None: None}
    test_rows = [
        *(("m", n, margin) for n, margin in enumerate(expected_risks)),
        ("unmapped", 99, 1.0),
    ]
    result_df = apply_calibration(
        create_local_table(spark, test_rows, "model string, n int, margin double"),
        calibration,
        "n",
    )
    assert [row[3] for row in sorted_rows(result_df)] == pytest.approx(
        [*expected_risks.values(), None]
    )
