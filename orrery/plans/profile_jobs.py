"""Jobs that describe the clusters of each dataset, each taking ``(spark, folder)``.

The reduced-space jobs read the stored labelled table of the standardise,
three-component, k=5 clustering; the raw-space jobs that of the k=6
clustering on the original coordinates.  Every job uses exactly one
labelling, so sizes, locations and shapes always agree.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.functions.parsing import plain_decimal
from orrery.operators import profile as PR
from orrery.operators.agreement import matched_labels
from orrery.plans.clustering import COORDS, PointModels
from orrery.plans.point_jobs import (GROUP, KEY, PCS, coordinate_quantiles, current_points, point_models,
                                     raw_space_table, reduced_labelled, reduced_space_table)
from orrery.sources import tables as TB
from orrery.sources.sinks import RunFolder

# Every dataset is one group; clusters per dataset stay below this bound,
# which sizes the per-cluster parameter tables joined back to the points.
MAX_GROUPS_FOR_BROADCAST = 1 << 14


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return PR.cluster_sizes(reduced_space_table(spark, folder), GROUP)


def cluster_locations(spark: SparkSession, folder: str) -> DataFrame:
    labelled = reduced_space_table(spark, folder)
    return (labelled.groupBy(*GROUP, "cluster")
            .agg(F.count(F.lit(1)).alias("n_points"), *[F.avg(c).alias(c) for c in COORDS]))


def cluster_spread(spark: SparkSession, folder: str) -> DataFrame:
    return PR.cluster_spread(reduced_space_table(spark, folder), GROUP, COORDS)


def cluster_shapes(spark: SparkSession, folder: str) -> DataFrame:
    return PR.cluster_shapes(reduced_space_table(spark, folder), GROUP, COORDS)


def cluster_report(spark: SparkSession, folder: str, palette: str = "dusk") -> DataFrame:
    labelled = reduced_space_table(spark, folder)
    return PR.cluster_report(labelled, GROUP, COORDS, TB.palette_colours(spark, folder), palette)


def compare_clusterings(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-count raw k=6 and reduced k=5 labels of the same points.

    Both labellings are computed on one point table with broadcast joins
    against the two small centre tables, so no join on point_id is needed.
    """
    pm = point_models(spark, folder)
    try:
        raw = pm.raw_fit(6)
        red = pm.reduced_fit(5, 3)
        run = RunFolder(spark, "compare_clusterings")
        both = raw.assign(red.assign(pm.projected(3), "label_b", "distance_b"), "label_a",
                          "distance_a")
        stored = run.save(both.select(*GROUP, *KEY, "label_a", "label_b"), "labels")
        return PR.compare_clusterings(stored, GROUP, "label_a", "label_b").select(
            "dataset_id", "label_a", "label_b", "n_points", "is_best_match")
    finally:
        pm.release()


def cluster_sizes_by_month(spark: SparkSession, folder: str) -> DataFrame:
    labelled = reduced_space_table(spark, folder, extra=("observed_at",))
    return PR.cluster_sizes_by_month(labelled, GROUP).select(
        "dataset_id", "cluster", "month", "n_points", "share")


def cluster_drift_by_month(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """Share of each month's readings that change group against the centres of the month before.

    Every dataset's month is clustered alone.  Its readings are also labelled with the centres of
    the dataset's latest earlier month, and the two months' clusters are paired one to one.
    """
    month = [*GROUP, "month"]
    points = (current_points(spark, folder).where("observed_at IS NOT NULL")
              .select(*GROUP, PR.utc_month(F.col("observed_at")).alias("month"), *KEY, *COORDS))
    pm = PointModels(points, group_cols=month)
    run = RunFolder(spark, "cluster_drift_by_month")
    try:
        fit = pm.raw_fit(k)
        months = fit.centers[month].drop_duplicates().sort_values(month)
        months["next"] = months.groupby(GROUP)["month"].shift(-1)
        earlier = fit.centers.merge(months.dropna(), on=month).drop(columns="month").rename(columns={"next": "month"})
        both = replace(fit, centers=earlier).assign(fit.assign(pm.points).drop("distance"), "prev_cluster")
        pairs = both.groupBy(*month, "cluster", "prev_cluster").agg(F.count("*").alias("n_points"))
        matched = matched_labels(pairs, month, "cluster", "prev_cluster")
        drift = fit.centers_frame(spark).join(matched, [*month, "cluster"], "left").select(
            *month, "cluster", "n_points", *COORDS, "prev_cluster", "share_changed")
        return run.save(drift, "drift")
    finally:
        pm.release()


def far_points(spark: SparkSession, folder: str, factor: float = 3.0) -> DataFrame:
    labelled = raw_space_table(spark, folder)
    return PR.far_points(labelled, GROUP, "point_id", MAX_GROUPS_FOR_BROADCAST, factor)


def silhouette_by_cluster(spark: SparkSession, folder: str) -> DataFrame:
    labelled = raw_space_table(spark, folder)
    return PR.silhouette(labelled, GROUP, "point_id", COORDS).select(
        "dataset_id", "cluster", "n_points", "silhouette")


def nearest_points_to_centroids(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    labelled = raw_space_table(spark, folder)
    top = PR.top_per_cluster(labelled, GROUP, [F.col("distance"), F.col("point_id")], n)
    return top.select("dataset_id", "cluster", F.col("rank").cast("int"), "point_id",
                      "distance", *COORDS)


def cluster_members(spark: SparkSession, folder: str, cluster: int = 0) -> DataFrame:
    labelled = reduced_space_table(spark, folder)
    return labelled.where(F.col("cluster") == cluster).select("dataset_id", "point_id", *PCS)


def scatter_points(spark: SparkSession, folder: str, per_cluster: int = 200) -> DataFrame:
    """A repeatable capped sample per cluster (ranked by MD5 of the point id)."""
    labelled = reduced_space_table(spark, folder)
    return scatter_sample(labelled, per_cluster)


def scatter_sample(labelled: DataFrame, per_cluster: int = 200) -> DataFrame:
    h = F.md5(F.col("point_id").cast("string"))
    top = PR.top_per_cluster(labelled, GROUP, [h, F.col("point_id")], per_cluster)
    return top.select("dataset_id", "cluster", "point_id", *PCS)


def coordinate_histograms(spark: SparkSession, folder: str, bins: int = 20) -> DataFrame:
    labelled = reduced_space_table(spark, folder)
    return PR.coordinate_histograms(labelled, GROUP, COORDS, MAX_GROUPS_FOR_BROADCAST, bins)


def projection_density(spark: SparkSession, folder: str, cell: float = 0.25) -> DataFrame:
    return PR.projection_density(reduced_space_table(spark, folder), GROUP, PCS, cell)


def approx_cluster_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    labelled = reduced_space_table(spark, folder)
    q = coordinate_quantiles(labelled, [*GROUP, "cluster"], COORDS, [0.05, 0.5, 0.95])
    return q.select("dataset_id", "cluster", "dim", "q", "value", "n_points")


def format_locations(spark: SparkSession, folder: str, digits: int = 4) -> DataFrame:
    """One line of text per raw k=6 centre: ``Cluster <c> centroid: [v1, ..., v6]``."""
    pm = point_models(spark, folder)
    try:
        centres = pm.raw_fit(6).centers_frame(spark)
        values = F.concat_ws(", ", *[plain_decimal(F.col(c), digits) for c in COORDS])
        text = F.concat(F.lit("Cluster "), F.col("cluster").cast("string"),
                        F.lit(" centroid: ["), values, F.lit("]"))
        return centres.select("dataset_id", "cluster", text.alias("text"))
    finally:
        pm.release()


def describe_clusters(pm: PointModels, run: RunFolder, palette: DataFrame,
                      palette_name: str = "dusk") -> DataFrame:
    """Size, mean location, component-space centre, shape and colour per cluster."""
    labelled = reduced_labelled(pm, run)
    fit = pm.reduced_fit(5, 3)
    centres = fit.centers_frame(pm.spark).select(*pm.group_cols, "cluster", *PCS)
    report = PR.cluster_report(labelled, pm.group_cols, COORDS, palette, palette_name)
    return report.join(F.broadcast(centres), [*pm.group_cols, "cluster"])
