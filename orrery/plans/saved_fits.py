"""Fits that outlive their run: saved as small tables, loaded later, applied without refitting."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orrery.operators import current as CUR
from orrery.operators import kmeans as KM
from orrery.operators import pca as PCA
from orrery.operators import scaling as SC
from orrery.plans.clustering import COORDS, SCALED, PointModels, local_copy
from orrery.sources import tables as TB
from orrery.sources.sinks import RunFolder
from orrery.sources.text import parse_points, read_folder

GROUP = ["dataset_id"]
GROUP_SCHEMA = T.StructType([T.StructField("dataset_id", T.LongType())])


@dataclass
class ReducedFit:
    """Scaler, components and centroids of each dataset: all that labelling readings takes.

    ``scaler`` has dataset_id, dim, mean and sd; ``components`` dataset_id, component, dim and
    loading; ``centroids`` dataset_id, cluster, dim and value in component space.
    """

    scaler: DataFrame
    components: DataFrame
    centroids: DataFrame
    n: int = 3

    @classmethod
    def load(cls, run: RunFolder, n: int = 3) -> ReducedFit:
        """Read a saved fit; its tables are as small as the number of datasets."""
        return cls(*(local_copy(run.read(name)) for name in ("scaler", "components", "centroids")), n)

    def save(self, run: RunFolder) -> None:
        for name in ("scaler", "components", "centroids"):
            run.save(getattr(self, name), name)

    @property
    def features(self) -> list[str]:
        return [f"pc{c}" for c in range(1, self.n + 1)]

    def project(self, points: DataFrame) -> DataFrame:
        """``points`` (dataset_id, x1..x6, more) with their components ``pc1``, ``pc2``, ..."""
        wide = self.scaler.groupBy(*GROUP).agg(*(
            F.max(F.when(F.col("dim") == i, F.col(c))).alias(f"{c}_{i}")
            for i in range(1, len(COORDS) + 1) for c in ("mean", "sd")))
        count = self.scaler.select(*GROUP).distinct().count()
        scaled = SC.standardize(points, wide, GROUP, COORDS, SCALED, count)
        return PCA.project(scaled, self.components, GROUP, SCALED, self.n, count).drop(*SCALED)

    def label(self, points: DataFrame) -> DataFrame:
        """``points`` with components, the nearest centroid's ``cluster`` and the ``distance`` to it.

        Readings of datasets without a fit give no rows.
        """
        rows = self.centroids.toPandas().pivot(index=[*GROUP, "cluster"], columns="dim", values="value").reset_index()
        rows.columns = [*GROUP, "cluster", *self.features][:len(rows.columns)]
        most = int(rows["cluster"].max()) + 1 if len(rows) else 1
        return KM.KMeansFit(GROUP, self.features, GROUP_SCHEMA, rows, rows, most).assign(self.project(points))


def fit_reduced(pm: PointModels, k: int = 5, n: int = 3) -> ReducedFit:
    """Standardise, reduce to ``n`` components and cluster every dataset of ``pm``."""
    return ReducedFit(pm.scaler(), pm.components().where(F.col("component") <= n),
                      pm.reduced_fit(k, n).centers_long(pm.spark), n)


def fit_by_coordinates(pm: PointModels, k: int = 5, n: int = 3) -> ReducedFit:
    """As :func:`fit_reduced`, for points that have no key of their own.

    The fit starts from the different points, each with its count, dealt and sorted by their
    coordinates, so neither order nor origin of the rows matters.  Clusters are numbered by their
    smallest member, compared by the coordinates.
    """
    fit = ReducedFit(pm.scaler(), pm.components().where(F.col("component") <= n),
                     pm.spark.createDataFrame([], "dataset_id long, cluster int, dim int, value double"), n)
    parts = int(pm.spark.conf.get("spark.sql.shuffle.partitions"))
    different = (pm.points.repartition(parts, *GROUP, *COORDS).groupBy(*GROUP, *COORDS)
                 .agg(F.count("*").alias("n_rows")).sortWithinPartitions(*COORDS))
    fit.centroids = KM.fit(fit.project(different), GROUP, fit.features, k, order_cols=COORDS,
                           weight="n_rows").centers_long(pm.spark)
    return fit


def label_with_saved_fit(spark: SparkSession, folder: str, until: str = "2026-07-01 00:00:00") -> DataFrame:
    """Fit on the readings loaded before ``until`` (UTC), then label the later ones from the saved fit.

    Either set is reduced to its own current valid readings, so a reading corrected later has a
    row in both.  Datasets that only the later set has are listed beside the result.
    """
    run = RunFolder(spark, "label_with_saved_fit")
    rows = TB.point_rows(spark, folder)
    is_new = F.unix_micros("loaded_at") >= F.unix_micros(F.to_timestamp_ltz(F.lit(f"{until}+00:00")))
    columns = ["point_id", "is_new", *GROUP, "pc1", "pc2", "pc3", "cluster", "distance"]

    def current(which) -> DataFrame:
        return CUR.current_point_rows(rows.where(which)).select(*GROUP, "point_id", *COORDS)

    pm = PointModels(current(~is_new))
    try:
        fit = fit_reduced(pm)
        fit.save(run)
        run.save(fit.label(pm.points).withColumn("is_new", F.lit(False)).select(columns), "fitted_labels")
    finally:
        pm.release()
    return label_later_readings(run, current(is_new)).select(columns).unionByName(run.read("fitted_labels"))


def label_later_readings(run: RunFolder, points: DataFrame) -> DataFrame:
    """Label ``points`` from the fit that an earlier run saved; store the labels and what had no fit."""
    fit = ReducedFit.load(run)
    new = run.save(fit.label(points).withColumn("is_new", F.lit(True)), "new_labels")
    run.save(points.select(*GROUP).distinct().join(fit.centroids, GROUP, "left_anti"), "datasets_without_fit")
    return new


def cluster_text_folder(spark: SparkSession, path: str, k: int = 5) -> DataFrame:
    """From a folder of plain number text to labelled points: parse, standardise, reduce, cluster.

    All lines of all files below ``path`` form one set of points; equal lines all stay.  How lines
    are spread over files does not matter: the fit starts from the different points, each with its
    count, dealt and sorted by their coordinates.  Clusters are numbered by their smallest member,
    compared by (x1, ..., x6).  Rejected lines, the labelled points and the fit are stored.
    """
    run = RunFolder(spark, "cluster_text_folder")
    parsed = run.save(parse_points(read_folder(spark, path), COORDS), "parsed")
    run.save(parsed.where("reason IS NOT NULL").select("file_name", "value", "reason"), "quarantine")
    points = parsed.where("reason IS NULL").select(F.lit(0).cast("long").alias("dataset_id"), *COORDS)
    pm = PointModels(points, key_cols=COORDS)
    try:
        fit = fit_by_coordinates(pm, k)
        fit.save(run)
        return run.save(fit.label(pm.points).select(*COORDS, *fit.features, "cluster"), "labelled")
    finally:
        pm.release()
