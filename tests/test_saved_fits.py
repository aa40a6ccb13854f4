"""Fits saved and applied later, clustering from a path, and models put into service."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from orrery.plans import saved_fits as SF
from orrery.plans.clustering import COORDS, PointModels
from orrery.plans.profile_jobs import cluster_drift_by_month
from orrery.sources import tables as TB
from orrery.sources.sinks import RunFolder


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def clouds(seed: int, sizes=(40, 30, 20, 15, 10)) -> list[list[float]]:
    """Five well separated groups of points."""
    rng = np.random.default_rng(seed)
    centres = np.array([[0] * 6, [90, 0, 0, 5, 0, 0], [0, 90, 0, 0, 5, 0], [0, 0, 90, 0, 0, 5], [90, 90, 90, 5, 5, 5]])
    return [(centres[i] + rng.random(6)).tolist() for i, n in enumerate(sizes) for _ in range(n)]


def test_saved_fit_gives_the_fitted_labels(spark, folder):
    rows = [(d, 100 * d + i, *p) for d in (1, 2) for i, p in enumerate(clouds(d, (20, 20, 20, 20, 10)))]
    points = spark.createDataFrame([*rows, (3, 9999, *[1.0] * 6)], "dataset_id long, point_id long, " + ", ".join(f"{c} double" for c in COORDS))
    run = RunFolder(spark, "fit", folder)
    pm = PointModels(points)
    fitted = {r["point_id"]: r["cluster"] for r in pm.reduced_labelled().collect()}
    SF.fit_reduced(pm).save(run)
    pm.release()
    later = SF.label_later_readings(RunFolder(spark, "fit", folder), points.union(
        points.limit(1).withColumn("dataset_id", F.lit(77).cast("long"))))
    assert {r["point_id"]: r["cluster"] for r in later.collect()} == fitted
    assert {r["dataset_id"] for r in run.read("datasets_without_fit").collect()} == {3, 77}


def test_later_readings_keep_the_fit_of_the_first(spark, sf001):
    got = SF.label_with_saved_fit(spark, sf001)
    assert got.groupBy("point_id", "is_new").count().where("count > 1").count() == 0
    assert {r["is_new"] for r in got.select("is_new").distinct().collect()} == {True, False}
    assert got.where("cluster IS NULL OR distance IS NULL OR cluster > 4").count() == 0


def write_text(folder: str, lines: list[str], files: int) -> str:
    path = os.path.join(folder, f"text-{files}")
    for i in range(files):
        os.makedirs(os.path.join(path, f"part {i % 2}"), exist_ok=True)
        with open(os.path.join(path, f"part {i % 2}", f"{files * 7 - i}.txt"), "w", newline="") as f:
            f.write("".join(line + ("\r\n" if i % 2 else "\n") for line in lines[i::files]))
    return path


def test_labels_of_a_folder_do_not_depend_on_its_files(spark, folder):
    points = clouds(5)
    lines = [" ".join(map(repr, p)) for p in points + points[:7]] + ["", "1 2 3", "n/a"]
    results = []
    for files in (1, 5):
        random.Random(files).shuffle(lines)
        rows = SF.cluster_text_folder(spark, write_text(folder, lines, files)).collect()
        results.append(sorted((*(r[c] for c in COORDS), r["cluster"]) for r in rows))
    assert results[0] == results[1] and len(results[0]) == len(points) + 7
    by_point = {r[:6]: r[6] for r in results[0]}
    true = [by_point[tuple(p)] for p in points]
    assert len(set(true[:40])) == len(set(true[40:70])) == 1 and len(set(true)) == 5
    first = {}
    for *_, cluster in results[0]:                       # sorted by coordinates: labels appear in order
        first.setdefault(cluster, len(first))
    assert first == {i: i for i in range(5)}


def test_a_folder_without_numbers(spark, folder):
    assert SF.cluster_text_folder(spark, write_text(folder, ["no numbers", ""], 1)).count() == 0


def write_tables(spark, folder: str, rows: list, models: list, params: list) -> str:
    for name, data, schema in (("point_rows", rows, TB.POINT_ROWS), ("models", models, TB.MODELS),
                               ("model_params", params, TB.MODEL_PARAMS)):
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


T0 = dt.datetime(2026, 3, 5)


def readings(dataset: int, points: list, when: dt.datetime = T0, first: int = 0) -> list:
    return [(1000 * dataset + first + i, dataset, *p, when, when, "b") for i, p in enumerate(points)]


def test_drift_between_months(spark, folder):
    sizes, months = (12, 10, 8, 6, 4), [dt.datetime(2026, m, 5) for m in (3, 4, 6)]
    points = [clouds(9, sizes), clouds(10, sizes), [[v + 500 for v in p] for p in clouds(11, sizes)]]
    rows = [r for i, (m, p) in enumerate(zip(months, points)) for r in readings(1, p, m, 100 * i)]
    rows += readings(2, clouds(3, (3, 0, 0, 0, 0)), T0)
    tables = write_tables(spark, folder, rows, [], [])
    got = cluster_drift_by_month(spark, tables, k=5).collect()
    of = lambda d, month: [r for r in got if (r["dataset_id"], r["month"].month) == (d, month)]
    assert sorted(r["n_points"] for r in of(1, 4)) == sorted(sizes)
    assert {r["share_changed"] for r in of(1, 4)} == {0.0} and len({r["prev_cluster"] for r in of(1, 4)}) == 5
    # After a jump every reading lies nearest to one old centre, which one cluster is paired with.
    assert {r["share_changed"] for r in of(1, 6)} == {(40 - 12) / 40}
    assert {(r["prev_cluster"], r["share_changed"]) for r in of(1, 3) + of(2, 3)} == {(None, None)}
