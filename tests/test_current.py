"""Choosing the current version of each point, on made-up rows with repeats and bad values."""

from __future__ import annotations

import datetime as dt

from orrery.operators import current as CUR
from orrery.sources import tables as TB

NAN, INF = float("nan"), float("inf")
T0, T1 = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)


def rows(spark, data):
    return spark.createDataFrame(data, TB.POINT_ROWS)


def test_latest_version_wins_and_validity(spark):
    # Made-up readings: an exact repeat, a corrected re-delivery, a tie on loaded_at,
    # a point whose latest version is bad, negative zero and NaN.
    data = [
        (1, 10, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, T0, T0, "b1"),
        (1, 10, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, T0, T0, "b1"),
        (1, 10, 9.0, 2.0, 3.0, 4.0, 5.0, 6.0, T0, T1, "b2"),
        (2, 10, 5.0, 0.0, 0.0, 0.0, 0.0, 0.0, T0, T1, "b2"),
        (2, 10, 4.0, 0.0, 0.0, 0.0, 0.0, 0.0, T0, T1, "b3"),
        (3, 11, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, T0, T0, "b1"),
        (3, 11, None, 1.0, 1.0, 1.0, 1.0, 1.0, T0, T1, "b2"),
        (4, 11, -0.0, 1.0, 1.0, 1.0, 1.0, 1.0, None, T0, None),
        (5, 11, NAN, 1.0, 1.0, 1.0, 1.0, 1.0, T0, T0, "b1"),
        (6, 11, None, None, None, None, None, None, T0, T0, "b1"),
        (7, 11, INF, NAN, None, 1.0, 1.0, 1.0, T0, T0, "b1"),
        (8, 11, 1.0, 1.0, 1.0, 1.0, 1.0, -INF, T0, T0, "b1"),
    ]
    df = rows(spark, data)
    cur = {r["point_id"]: r for r in CUR.current_point_rows(df).collect()}
    assert set(cur) == {1, 2, 4}
    assert cur[1]["x1"] == 9.0 and cur[1]["n_versions"] == 2
    assert cur[2]["x1"] == 4.0 and cur[2]["batch"] == "b3"
    assert str(cur[4]["x1"]) == "0.0"
    bad = {r["point_id"]: (r["reason"], r["n_bad"]) for r in CUR.point_row_problems(df).collect()}
    assert bad == {3: ("null", 1), 5: ("nan", 1), 6: ("all_null", 6), 7: ("null", 3),
                   8: ("infinite", 1)}
    dup = {r["point_id"]: r for r in CUR.duplicate_readings(df).collect()}
    assert dup[1]["n_rows"] == 3 and dup[1]["n_versions"] == 2 and dup[1]["changed"]
    assert dup[3]["n_coordinate_versions"] == 2


def test_profile_counts_bad_values(spark):
    data = [(1, 5, 1.0, NAN, None, INF, 0.0, -0.0, T0, T1, "b"),
            (2, 5, 3.0, 1.0, 2.0, 1.0, 1.0, 1.0, None, T1, "b")]
    prof = {r["dim"]: r for r in CUR.dimension_profile(rows(spark, data)).collect()}
    assert prof[1]["mean"] == 2.0 and prof[1]["n_rows"] == 2
    assert prof[2]["n_nan"] == 1 and prof[2]["min"] == 1.0 and prof[2]["sd"] is None
    assert prof[3]["n_null"] == 1 and prof[4]["n_infinite"] == 1
    assert prof[5]["n_zero"] == 1 and prof[6]["n_zero"] == 1
    late = CUR.late_rows_report(rows(spark, data)).collect()
    assert {r["day"] for r in late} == {dt.date(2026, 3, 1), None}
