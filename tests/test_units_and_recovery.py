"""Exact quantiles, repair of wrong units, and lines recovered from quarantine."""

from __future__ import annotations

import math

import numpy as np
import pytest
from orrery.operators.units import exact_quantile, repair_units

COORDS = [f"x{i}" for i in range(1, 7)]


def test_exact_quantile_equals_a_full_sort(spark):
    rng = np.random.default_rng(1)
    groups = {1: rng.exponential(5, 4000), 2: np.r_[np.full(3000, 7.25), rng.random(100) * 1e9], 3: np.array([2.5]),
              4: np.array([0.0, 0.0]), 5: 1 + rng.random(5000) * 1e-13, 6: np.arange(10.0), 7: np.r_[1e-300, 1e300, np.ones(8)]}
    rows = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs], "g long, v double").repartition(5)
    for share in (0.5, 0.9, 1.0):
        got = {r["g"]: r["v"] for r in exact_quantile(rows, "g", "v", share).collect()}
        assert got == {g: np.sort(v)[math.ceil(share * len(v)) - 1] for g, v in groups.items()}
    assert exact_quantile(rows.where("g > 99"), "g", "v", 0.9).count() == 0


@pytest.mark.parametrize("scale", [1.0, 1024.0])
def test_wrong_units_are_scaled_back(spark, scale):
    rng = np.random.default_rng(2)
    points = rng.random((40, 6)) * 50 + 1
    rows = [(1, i, *(float(v) * scale * (1000 if i in (3, 17) else 1) for v in p)) for i, p in enumerate(points)]
    rows += [(2, 100 + i, *[0.0] * 6) for i in range(19)] + [(2, 200, *[9000.0] * 6)]     # limit 0: nothing is wrong
    schema = "dataset_id long, point_id long, " + ", ".join(f"{c} double" for c in COORDS)
    got = {r["point_id"]: r for r in repair_units(spark.createDataFrame(rows, schema)).collect()}
    assert {i for i, r in got.items() if r["repaired"]} == {3, 17} and len(got) == len(rows)
    for dataset, i, *x in rows:
        assert [got[i][c] for c in COORDS] == [v / 1000 if i in (3, 17) else v for v in x]
