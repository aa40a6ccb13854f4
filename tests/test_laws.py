"""Laws that tie the clustering outputs together, checked on the smallest tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from orrery.plans import point_jobs as PJ
from orrery.plans import profile_jobs as PF


def per_dataset(df, col="n_points"):
    return {r["dataset_id"]: r["n"] for r in df.groupBy("dataset_id").agg(F.sum(col).alias("n")).collect()}


def test_sizes_and_matches_sum_to_points(spark, sf001):
    current = per_dataset(PJ.select_coordinates(spark, sf001).withColumn("one", F.lit(1)), "one")
    assert per_dataset(PF.cluster_sizes(spark, sf001)) == current
    pairs = PF.compare_clusterings(spark, sf001)
    assert per_dataset(pairs) == current
    best = pairs.groupBy("dataset_id", "label_a").agg(F.sum(F.col("is_best_match").cast("int")).alias("b"))
    assert best.where("b != 1").count() == 0


def test_histograms_and_density_cover_every_point(spark, sf001):
    sizes = {(r["dataset_id"], r["cluster"]): r["n_points"] for r in PF.cluster_sizes(spark, sf001).collect()}
    hist = (PF.coordinate_histograms(spark, sf001).groupBy("dataset_id", "cluster", "dim")
            .agg(F.sum("n_points").alias("n")).collect())
    assert all(r["n"] == sizes[(r["dataset_id"], r["cluster"])] for r in hist)
    dens = per_dataset(PF.projection_density(spark, sf001))
    assert dens == {d: sum(v for (dd, _), v in sizes.items() if dd == d) for d, _ in sizes}
