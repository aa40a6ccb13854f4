"""Scaler and principal components on made-up data, and the cluster shape rule."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from orrery.operators import profile as PR
from orrery.plans.clustering import COORDS, PointModels


@pytest.fixture(scope="module")
def models(spark):
    rng = np.random.default_rng(7)
    frames = []
    for g, scale in [(1, [5, 3, 1, 0.5, 0.2, 0.1]), (2, [1, 1, 1, 1, 1, 1])]:
        base = rng.normal(size=(400, 6)) * np.array(scale)
        mix = np.linalg.qr(rng.normal(size=(6, 6)))[0]
        frames.append(pd.DataFrame(base @ mix + 50, columns=COORDS).assign(dataset_id=g))
    # A made-up dataset with a constant coordinate and one with a single point.
    const = pd.DataFrame(rng.normal(size=(50, 6)), columns=COORDS).assign(x3=7.0, dataset_id=3)
    single = pd.DataFrame([[1.0] * 6], columns=COORDS).assign(dataset_id=4)
    pdf = pd.concat(frames + [const, single], ignore_index=True)
    pdf["point_id"] = np.arange(len(pdf), dtype="int64")
    pm = PointModels(spark.createDataFrame(pdf))
    yield pdf, pm
    pm.release()


def test_scaler_laws(models):
    pdf, pm = models
    s = pm.standardized().toPandas()
    for g, part in s.groupby("dataset_id"):
        if g == 4:
            assert (part[["s1", "s2"]] == 0).all().all()
            continue
        for c in ["s1", "s2", "s4"]:
            assert abs(part[c].mean()) < 1e-9 and abs(part[c].std(ddof=1) - 1) < 1e-9
    assert (s[s.dataset_id == 3]["s3"] == 0).all()


def test_components_orthonormal_and_signed(models):
    pdf, pm = models
    comps = pm.components().toPandas()
    assert 4 not in set(comps.dataset_id)
    for g, part in comps.groupby("dataset_id"):
        w = part.pivot(index="component", columns="dim", values="loading").to_numpy()
        assert np.allclose(w @ w.T, np.eye(len(w)), atol=1e-9)
        for row in w:
            assert row[np.argmax(np.abs(row))] > 0
        shares = part.groupby("component")["explained"].first()
        assert shares.is_monotonic_decreasing and abs(shares.sum() - 1) < 1e-9
    proj = pm.projected(3).toPandas()
    g1 = proj[proj.dataset_id == 1]
    eig = comps[(comps.dataset_id == 1) & (comps.dim == 1)].set_index("component")["eigenvalue"]
    for c in (1, 2, 3):
        assert abs(g1[f"pc{c}"].mean()) < 1e-9
        assert abs(g1[f"pc{c}"].var(ddof=1) - eig[c]) < 1e-6 * eig[c]
    assert abs(np.corrcoef(g1.pc1, g1.pc2)[0, 1]) < 1e-9


@pytest.mark.parametrize("n,eig,kurt,shape", [
    (100, [9, 0, 0, 0, 0, 0], [-1.2] * 6, "line"),
    (100, [9, 4, 0.001, 0, 0, 0], [0] * 6, "slab"),
    (100, [1, 1, 1, 1, 1, 1], [6] * 6, "star"),
    (100, [1, 1, 1, 1, 1, 1], [-1.2] * 6, "rectangle"),
    (100, [1.2, 1, 1, 1, 1, 1], [-0.3] * 6, "sphere"),
    (100, [9, 1, 1, 1, 1, 1], [-0.3] * 6, "ellipse"),
    (6, [9, 1, 1, 1, 1, 1], [0] * 6, "undetermined"),
])
def test_shape_rule(n, eig, kurt, shape):
    assert PR.name_shape(n, 6, np.array(eig, float), kurt)[3] == shape
