"""The cost curve over k and the number of clusters chosen from it."""

import datetime as dt

import numpy as np
import pytest

from orrery.plans import point_jobs as PJ
from orrery.sources import tables as TB


@pytest.fixture
def made_up_folder(spark, tmp_path):
    """Made-up readings: three groups of 40 around distant places."""
    rng, day = np.random.default_rng(4), dt.datetime(2026, 3, 1)
    values = np.concatenate([rng.normal(at, 1.0, (40, 6)) for at in (0.0, 50.0, 100.0)])
    rows = [(i, 7, *map(float, v), day, day, "b") for i, v in enumerate(values)]
    columns = ["point_id", "dataset_id", *PJ.COORDS, "observed_at", "loaded_at", "batch"]
    spark.createDataFrame(rows, columns).select(
        *[PJ.F.col(f.name).cast(f.dataType) for f in TB.POINT_ROWS]).write.parquet(f"{tmp_path}/point_rows.parquet")
    return str(tmp_path), ((values - values.mean(0)) ** 2).sum()


@pytest.fixture
def passes(monkeypatch):
    """The folders whose current readings were worked out, one entry each time."""
    found, current = [], PJ.current_points
    monkeypatch.setattr(PJ, "current_points", lambda spark, folder: found.append(folder) or current(spark, folder))
    return found


def test_cost_by_k_works_out_the_current_readings_once(spark, made_up_folder, passes):
    folder, total = made_up_folder
    rows = {r["k"]: r for r in PJ.cost_by_k(spark, folder, (2, 3)).collect()}
    assert passes == [folder]
    assert rows[3]["cost"] < 1000 < rows[2]["cost"]
    assert all(r["cost_ratio"] == pytest.approx(r["cost"] / total) for r in rows.values())


def test_choose_k_works_out_the_current_readings_once(spark, made_up_folder, passes):
    folder, total = made_up_folder
    row, = PJ.choose_k(spark, folder, (1, 2, 3, 4, 5)).collect()
    assert passes == [folder]
    assert row["k"] in (2, 3) and row["cost_ratio"] == pytest.approx(row["cost"] / total)
