"""States of readings over time, and the report over typed readings and text lines together."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orrery.operators import current as CUR
from orrery.operators.history import readings_at, reading_history
from orrery.plans import combined_report as CR
from orrery.sources import tables as TB
from tests.conftest import canon_rows

COORDS = [f"x{i}" for i in range(1, 7)]


def day(n):
    return dt.datetime(2026, 5, n, tzinfo=dt.timezone.utc)


def test_states_of_a_corrected_reading(spark):
    nan = float("nan")
    rows = [(1, 7, *x, day(1), day(n), batch) for n, batch, x in [
        (2, "a", [1.0, 0.0, 1, 1, 1, 1]), (2, "b", [1.0, 0.0, 1, 1, 1, 1]), (2, "a", [1.0, 0.0, 1, 1, 1, 2]),
        (3, "c", [1.0, -0.0, 1, 1, 1, 1]), (4, "d", [nan, 0.0, 1, 1, 1, 1]), (5, "e", [nan, 0.0, 1, 1, 1, 1]),
        (6, "f", [1.0, 0.0, 1, 1, 1, 1])]] + [(2, 8, *[None] * 6, None, day(9), None)]
    rows = [tuple(float(v) if isinstance(v, int) and 1 < i < 8 else v for i, v in enumerate(r)) for r in rows]
    given = spark.createDataFrame(rows, "point_id long, dataset_id long, " + ", ".join(f"{c} double" for c in COORDS)
                                  + ", observed_at timestamp, loaded_at timestamp, batch string")
    history = reading_history(given)
    utc = lambda t: t and t.astimezone(dt.timezone.utc)
    got = [(r.point_id, utc(r.valid_from), utc(r.valid_to), r.valid) for r in history.orderBy("point_id", "valid_from").collect()]
    assert got == [(1, day(2), day(4), True), (1, day(4), day(6), False), (1, day(6), None, True), (2, day(9), None, False)]
    assert [readings_at(history, day(n)).count() for n in (1, 2, 3, 4, 5, 6)] == [0, 1, 1, 0, 0, 1]
    assert reading_history(given.limit(0)).count() == 0


def test_history_gives_the_current_readings_of_any_time(spark, sf001):
    rows = TB.point_rows(spark, sf001)
    history = reading_history(rows).persist()
    columns = ["point_id", *COORDS]
    for time in (dt.datetime(2026, 5, 20, 7, tzinfo=dt.timezone.utc), dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)):
        want = CUR.current_point_rows(rows.where(F.col("loaded_at") <= F.lit(time))).select(columns)
        assert canon_rows(readings_at(history, time).select(columns).collect()) == canon_rows(want.collect())
    history.unpersist()


@pytest.fixture
def feeds(spark, tmp_path):
    """Write made-up readings of one dataset, of which the first ``moved`` come as lines."""
    def write(name: str, moved: int) -> str:
        import numpy as np

        rng = np.random.default_rng(5)
        points = [[float(round(v, 3)) for v in 40 * (i % 5) + 10 + rng.random(6) * (1 + i % 5)] for i in range(100)]
        points[50] = [v * 1000 for v in points[50]]
        rows = [(i, 3, *p, day(1), day(2), "b") for i, p in enumerate(points) if i >= moved]
        rows.append((900, 3, *[None] * 6, day(1), day(2), "b"))
        lines = [("landing/ds3/2026-05-01/a.dat", i, (" " if i % 2 else ",").join(map(repr, points[i])), day(2))
                 for i in range(moved)]
        again = [(f.replace("a.dat", "z.dat"), n, v, day(3)) for f, n, v, _ in lines]
        folder = str(tmp_path / name)
        spark.createDataFrame(rows, "point_id long, dataset_id long, " + ", ".join(f"{c} double" for c in COORDS)
                              + ", observed_at timestamp, loaded_at timestamp, batch string"
                              ).write.parquet(f"{folder}/point_rows.parquet")
        spark.createDataFrame([*lines, *again, ("landing/ds3/2026-05-01/b.dat", 1, "no numbers", day(2))],
                              "file_name string, line_no long, value string, loaded_at timestamp").write.parquet(f"{folder}/point_lines.parquet")
        spark.createDataFrame([("dusk", i, f"colour {i}", "#000000") for i in range(4)],
                              "palette string, slot int, colour string, hex string").write.parquet(f"{folder}/palette_colours.parquet")
        return folder

    return write


def test_feeds_of_readings_do_not_matter_to_the_report(spark, feeds):
    few, many = (CR.full_cluster_report(spark, feeds(f"f{n}", n)).orderBy("cluster").collect() for n in (10, 60))
    assert [r.n_points for r in few] == [20] * 5 and [r.n_repaired for r in few] == [1, 0, 0, 0, 0]
    assert [r.n_lines for r in few] == [2] * 5 and [r.n_lines for r in many] == [12] * 5
    assert [r.colour for r in few] == ["colour 0", "colour 1", "colour 2", "colour 3", None]
    assert all(40 * r.cluster + 10 < r.x1 < 40 * r.cluster + 16 for r in few)
    same = lambda rows: canon_rows([tuple(v for c, v in r.asDict().items() if c != "n_lines") for r in rows])
    assert same(few) == same(many)
