"""Readings in a wrong unit: exact quantiles per group, and values scaled back."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.operators.scaling import join_small

COORDS = ["x1", "x2", "x3", "x4", "x5", "x6"]
CELLS = 1024


def exact_quantile(rows: DataFrame, group: str, value: str, share: float) -> DataFrame:
    """The smallest value of each group that at least ``share`` of its rows don't exceed.

    No group is sorted or gathered.  Each round counts the rows between two bounds in 1,024 equal
    cells, and the cell with the wanted row gives the next bounds, until both are one value; that
    takes a few rounds.  ``rows`` is read in each of them.  Values must be finite.
    """
    spark = rows.sparkSession
    field = rows.schema[group].dataType.simpleString()
    ends = rows.groupBy(group).agg(F.min(value).alias("lo"), F.max(value).alias("hi"), F.count("*").alias("n"))
    # For each group the bounds and how many rows up to the wanted one lie between them.
    between = {r[group]: (r["lo"], r["hi"], math.ceil(share * r["n"])) for r in ends.collect()}
    found = {}
    while between:
        found |= {g: lo for g, (lo, hi, _) in between.items() if lo == hi}
        between = {g: b for g, b in between.items() if g not in found}
        if not between:
            break
        bounds = spark.createDataFrame([(g, lo, hi) for g, (lo, hi, _) in between.items()],
                                       f"{group} {field}, lo double, hi double")
        cell = F.floor((F.col(value) - F.col("lo")) / (F.col("hi") - F.col("lo")) * CELLS)
        counts = (join_small(rows.select(group, value), bounds, [group], len(between), 2)
                  .where(F.col(value).between(F.col("lo"), F.col("hi"))).groupBy(group, cell.alias("cell"))
                  .agg(F.count("*").alias("n"), F.min(value).alias("lo"), F.max(value).alias("hi")).collect())
        wanted = {g: w for g, (_, _, w) in between.items()}
        for r in sorted(counts, key=lambda r: r["lo"]):
            if 0 < wanted[r[group]] <= r["n"]:
                between[r[group]] = (r["lo"], r["hi"], wanted[r[group]])
            wanted[r[group]] -= r["n"]
    return spark.createDataFrame(list(found.items()), f"{group} {field}, {value} double")


def repair_units(points: DataFrame, factor: float = 1000.0, share: float = 0.9, times: float = 3.0) -> DataFrame:
    """``points`` (dataset_id, x1..x6, more) with wrong-unit readings divided by ``factor``.

    A reading is in the wrong unit, and ``repaired``, if its distance from the origin exceeds
    ``times`` the distance that ``share`` of its dataset don't exceed.  Where that is 0, none is.
    ``points`` is read several times, so it should be a stored table.
    """
    size = F.sqrt(sum(F.col(c) * F.col(c) for c in COORDS))
    sized = points.withColumn("size", size)
    limits = exact_quantile(sized, "dataset_id", "size", share).withColumnRenamed("size", "limit")
    wrong = (F.col("limit") > 0) & (F.col("size") > F.col("limit") * times)
    others = [c for c in points.columns if c not in COORDS]
    return join_small(sized, limits, ["dataset_id"], limits.count(), 1).select(
        *others, *(F.when(wrong, F.col(c) / factor).otherwise(F.col(c)).alias(c) for c in COORDS),
        wrong.alias("repaired"))
