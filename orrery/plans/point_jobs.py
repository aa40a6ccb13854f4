"""Jobs over the typed readings (``point_rows``), each taking ``(spark, folder)``.

Every clustering job starts from the current, valid version of each point
(:func:`orrery.operators.current.current_point_rows`) and clusters each
dataset alone.  Jobs that must keep their results write them under a fresh
run folder below ``spark.checkpoint.dir`` and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from orrery.operators import current as CUR
from orrery.operators import kmeans as KM
from orrery.operators import pca as PCA
from orrery.operators import scaling as SC
from orrery.operators.units import repair_units
from orrery.plans.clustering import COORDS, SCALED, PointModels, local_copy
from orrery.sources import tables as TB
from orrery.sources.sinks import RunFolder

GROUP = ["dataset_id"]
KEY = ["point_id"]
PCS = ["pc1", "pc2", "pc3"]


# -- current readings ------------------------------------------------------

def current_points(spark: SparkSession, folder: str) -> DataFrame:
    return CUR.current_point_rows(TB.point_rows(spark, folder))


def point_models(spark: SparkSession, folder: str,
                 extra: tuple[str, ...] = ()) -> PointModels:
    """Models over the current readings; ``extra`` columns ride along with each point."""
    cur = current_points(spark, folder).select(*GROUP, *KEY, *COORDS, *extra)
    return PointModels(cur)


def current_point_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current readings and the quarantine of unusable latest versions."""
    run = RunFolder(spark, "current_point_rows")
    rows = TB.point_rows(spark, folder)
    versions = run.save(CUR.chosen_versions(rows), "versions")
    good = (versions.where("valid")
            .select("point_id", "dataset_id", *[CUR.no_negative_zero(c) for c in COORDS],
                    "observed_at", "loaded_at", "batch", "n_versions"))
    run.save(CUR.problems_of(versions), "quarantine")
    return run.save(good, "current")


def point_row_problems(spark: SparkSession, folder: str) -> DataFrame:
    return CUR.point_row_problems(TB.point_rows(spark, folder))


def repair_unit_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Current readings with wrong units scaled back; the changed ones are also listed as delivered."""
    run = RunFolder(spark, "repair_unit_errors")
    points = run.save(current_points(spark, folder).select("point_id", "dataset_id", *COORDS), "delivered")
    repaired = run.save(repair_units(points).select("point_id", "dataset_id", *COORDS, "repaired"), "repaired")
    run.save(points.join(repaired.where("repaired").select("point_id"), "point_id"), "changed")
    return repaired


def select_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return current_points(spark, folder).select("point_id", "dataset_id", *COORDS)


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    return current_points(spark, folder).select(
        "point_id", "dataset_id", F.array(*[F.col(c) for c in COORDS]).alias("features"))


def preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` current readings with the smallest point_id, ranked (top-k, no full sort)."""
    cur = current_points(spark, folder)
    top = cur.orderBy("point_id").limit(n)
    return top.select(F.row_number().over(Window.orderBy("point_id")).cast("int").alias("rank"),
                      *cur.columns)


def duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    return CUR.duplicate_readings(TB.point_rows(spark, folder))


def late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    return CUR.late_rows_report(TB.point_rows(spark, folder))


def dimension_profile(spark: SparkSession, folder: str) -> DataFrame:
    return CUR.dimension_profile(TB.point_rows(spark, folder))


def approx_distinct_points(spark: SparkSession, folder: str) -> DataFrame:
    return CUR.approx_distinct_points(TB.point_rows(spark, folder))


QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def coordinate_quantiles(df: DataFrame, group_cols: list[str], cols: list[str],
                         qs: list[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (actual values, rank error about n / accuracy) per group and dim."""
    aggs = [F.count(F.lit(1)).alias("n_points")] + [
        F.percentile_approx(c, qs, accuracy).alias(f"_q{i}") for i, c in enumerate(cols, 1)]
    wide = df.groupBy(*group_cols).agg(*aggs)
    cells = [F.struct(F.lit(i).alias("dim"), F.lit(q).alias("q"),
                      F.get(F.col(f"_q{i}"), j).alias("value"))
             for i in range(1, len(cols) + 1) for j, q in enumerate(qs)]
    return wide.select(*group_cols, "n_points", F.inline(F.array(*cells)))


def approx_coordinate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    q = coordinate_quantiles(current_points(spark, folder), GROUP, COORDS, QUANTILES)
    return q.select("dataset_id", "dim", "q", "value", "n_points")


# -- scaler and components -------------------------------------------------

def fit_scaler(spark: SparkSession, folder: str) -> DataFrame:
    mom = SC.moments(current_points(spark, folder), GROUP, COORDS, with_cov=False)
    return SC.scaler_long(mom, GROUP, len(COORDS)).select("dataset_id", "dim", "n_points", "mean", "sd")


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    pm = point_models(spark, folder)
    run = RunFolder(spark, "standardize")
    try:
        return run.save(pm.standardized().select("point_id", "dataset_id", *SCALED), "scaled")
    finally:
        pm.release()


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    mom = SC.moments(current_points(spark, folder), GROUP, COORDS)
    return SC.correlations_long(mom, GROUP, len(COORDS))


def fit_pca(spark: SparkSession, folder: str) -> DataFrame:
    mom = SC.moments(current_points(spark, folder), GROUP, COORDS)
    pcs = PCA.principal_components(SC.standardized_covariance_long(mom, GROUP, len(COORDS)), GROUP, 3)
    return pcs.select("dataset_id", "component", "dim", "loading", "explained")


def project_pca(spark: SparkSession, folder: str) -> DataFrame:
    pm = point_models(spark, folder)
    run = RunFolder(spark, "project_pca")
    try:
        return run.save(pm.projected(3).select("point_id", "dataset_id", *PCS), "projected")
    finally:
        pm.release()


# -- k-means jobs ----------------------------------------------------------

def save_fit(run: RunFolder, fit: KM.KMeansFit, name: str) -> None:
    """Keep a fitted model: centres with sizes and the smallest member per cluster."""
    spark = run.spark
    centres = fit.centers.copy()
    centres["smallest_member"] = centres["min_id"].map(
        lambda v: None if v is None else str(tuple(v)) if isinstance(v, tuple) else str(v))
    long = fit.centers_long(spark)
    mapping = spark.createDataFrame(
        centres[[*fit.group_cols, "cluster", "n_points", "smallest_member"]].astype(
            {"cluster": "int32", "n_points": "int64"}),
        T.StructType(list(fit.group_schema.fields) + [
            T.StructField("cluster", T.IntegerType()), T.StructField("n_points", T.LongType()),
            T.StructField("smallest_member", T.StringType())]))
    run.save(long, f"{name}_centroids")
    run.save(mapping, f"{name}_labels")
    run.save(fit.summary_frame(spark), f"{name}_summary")


def assign_clusters(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """Label every usable delivered row (old versions and repeats too) with the raw k=6 model.

    The model is fitted on the current readings, as in :func:`cluster_raw_space`;
    each row with six finite coordinates then gets its nearest centre (a
    broadcast join against the small centre table, no shuffle of the rows).
    """
    pm = point_models(spark, folder)
    try:
        fit = pm.raw_fit(k)
        rows = TB.point_rows(spark, folder).where(CUR.all_finite())
        return RunFolder(spark, "assign_clusters").save(fit.assign(rows), "assignments")
    finally:
        pm.release()


def cluster_raw_space(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """Label every current point with its dataset's raw-space k-means cluster."""
    return raw_space_table(spark, folder, k).select(*GROUP, *KEY, *COORDS, "cluster")


def reduced_labelled(pm: PointModels, run: RunFolder, k: int = 5, n: int = 3,
                     extra: tuple[str, ...] = ()) -> DataFrame:
    """Standardise, project, cluster; write the scaler, components, model and labels."""
    fit = pm.reduced_fit(k, n)
    run.save(pm.scaler(), "scaler")
    run.save(pm.components().where(F.col("component") <= n), "components")
    save_fit(run, fit, "pca")
    labelled = fit.assign(pm.projected(n)).select(*pm.group_cols, *pm.key_cols, *COORDS,
                                                  *PCS[:n], "cluster", *extra)
    return run.save(labelled, "labelled")


def reduced_space_table(spark: SparkSession, folder: str,
                        extra: tuple[str, ...] = ()) -> DataFrame:
    """The stored labelled table of the reduced-space clustering (k=5, 3 components)."""
    pm = point_models(spark, folder, extra=extra)
    try:
        return reduced_labelled(pm, RunFolder(spark, "cluster_reduced_space"), extra=extra)
    finally:
        pm.release()


def raw_space_table(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """The stored raw-space labelled table with each point's distance to its centre."""
    pm = point_models(spark, folder)
    run = RunFolder(spark, "cluster_raw_space")
    try:
        fit = pm.raw_fit(k)
        save_fit(run, fit, "raw")
        return run.save(fit.assign(pm.points), "labelled")
    finally:
        pm.release()


def cluster_reduced_space(spark: SparkSession, folder: str) -> DataFrame:
    return reduced_space_table(spark, folder)


def write_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """The whole labelled point table as flat Parquet columns, returned as read back."""
    return cluster_reduced_space(spark, folder)


def write_by_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Store the projected, labelled points in one folder per (dataset_id, cluster)."""
    labelled = cluster_reduced_space(spark, folder)
    run = RunFolder(spark, "write_by_cluster")
    out = labelled.select(*GROUP, "cluster", *KEY, *PCS)
    return run.save(out, "by_cluster", partition_by=["dataset_id", "cluster"])


def fit_kmeans_sizes(spark: SparkSession, folder: str, ks: list[int]) -> tuple[DataFrame, DataFrame]:
    """Raw-space k-means per dataset for every k in ``ks``, and each dataset's total sum of squares (``tss``)."""
    pm = point_models(spark, folder)
    try:
        fit = KM.fit(pm.points, GROUP, COORDS, ks, order_cols=KEY)
        tss = local_copy(KM.total_sum_of_squares(pm.points, GROUP, COORDS))
        return fit.summary_frame(spark).select(
            "dataset_id", F.col("k").cast("int").alias("k"), "n_points", "n_clusters", "cost"), tss
    finally:
        pm.release()


def fit_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    return fit_kmeans_sizes(spark, folder, [5, 6])[0]


def cost_by_k(spark: SparkSession, folder: str, ks: tuple[int, ...] = tuple(range(2, 11))) -> DataFrame:
    """Cost curve over k with the share of total variation left unexplained."""
    costs, tss = fit_kmeans_sizes(spark, folder, list(ks))
    out = costs.join(F.broadcast(tss), "dataset_id", "left")
    ratio = F.when(F.col("tss") > 0, F.col("cost") / F.col("tss")).otherwise(F.lit(0.0))
    return out.select("dataset_id", "k", "n_clusters", "cost", ratio.alias("cost_ratio"))


def choose_k(spark: SparkSession, folder: str, ks: tuple[int, ...] = tuple(range(1, 11))) -> DataFrame:
    """Pick k per dataset by the elbow of the cost curve (largest second difference).

    The curve includes k = 1 (the total sum of squares).  The chosen k is the
    one where the drop in cost slows the most, i.e. the largest
    ``(cost[k-1] - cost[k]) - (cost[k] - cost[k+1])`` relative to the total.
    """
    curve, tss = (part.toPandas() for part in fit_kmeans_sizes(spark, folder, [k for k in ks if k >= 2]))
    rows = []
    for ds, part in curve.groupby("dataset_id"):
        total = float(tss.loc[tss.dataset_id == ds, "tss"].iloc[0]) if (tss.dataset_id == ds).any() else 0.0
        cost = {1: total, **dict(zip(part.k.astype(int), part.cost.astype(float)))}
        ks_sorted = sorted(cost)
        best_k, best_gain = 1, 0.0
        for k in ks_sorted[1:-1]:
            if total <= 0:
                break
            gain = ((cost[k - 1] - cost[k]) - (cost[k] - cost[k + 1])) / total
            if gain > best_gain:
                best_k, best_gain = k, gain
        rows.append((int(ds), int(best_k), float(cost[best_k]),
                     float(cost[best_k] / total) if total > 0 else 0.0, float(best_gain)))
    schema = T.StructType([T.StructField("dataset_id", T.LongType()),
                           T.StructField("k", T.IntegerType()),
                           T.StructField("cost", T.DoubleType()),
                           T.StructField("cost_ratio", T.DoubleType()),
                           T.StructField("elbow_strength", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def cluster_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Raw k=6 centres in original units and component-space k=5 centres."""
    pm = point_models(spark, folder)
    try:
        raw = pm.raw_fit(6).centers_long(spark).withColumn("space", F.lit("raw"))
        red = pm.reduced_fit(5, 3).centers_long(spark).withColumn("space", F.lit("pca"))
        return raw.unionByName(red).select("dataset_id", "space", "cluster", "dim", "value")
    finally:
        pm.release()


def recluster_full_space(spark: SparkSession, folder: str, scaled: bool = False) -> DataFrame:
    """Refit k=5 on all six coordinates (raw or standardised); centres in original units.

    Every fitted centre is the mean of its members, so no point is read again.
    """
    pm = point_models(spark, folder)
    columns = ["dataset_id", "cluster", "n_points"]
    try:
        if not scaled:
            return pm.raw_fit(5).centers_frame(spark).select(*columns, *COORDS)
        centres = pm.scaled_fit(5).centers_frame(spark).join(pm.moments(), GROUP)
        # Where sd is 0 all values equal the mean.
        return centres.select(*columns, *((F.col(f"mean_{i}") + F.col(s) * F.col(f"sd_{i}")).alias(c)
                                          for i, (c, s) in enumerate(zip(COORDS, SCALED), 1)))
    finally:
        pm.release()


def recluster_full_space_scaled(spark: SparkSession, folder: str) -> DataFrame:
    return recluster_full_space(spark, folder, scaled=True)


def cluster_with_dataset_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Standardise, reduce and cluster each dataset with its own k and component count."""
    pm = point_models(spark, folder)
    try:
        sets = TB.datasets(spark, folder).select(
            "dataset_id", F.coalesce("k_hint", F.lit(5)).alias("k_set"),
            F.least(F.coalesce("n_components", F.lit(3)), F.lit(6)).alias("n_set"))
        present = pm.moments().select("dataset_id")
        settings = (present.join(sets, "dataset_id", "left")
                    .select("dataset_id", F.coalesce("k_set", F.lit(5)).cast("int").alias("k_used"),
                            F.coalesce("n_set", F.lit(3)).cast("int").alias("n_used")))
        settings = local_settings(settings)
        n_max = 6
        proj = pm.projected(n_max, settings.select("dataset_id", "n_used"))
        proj = SC.join_small(proj, settings.select("dataset_id", "k_used"), GROUP, pm.n_groups(), 1)
        feats = [f"pc{c}" for c in range(1, n_max + 1)]
        fit = KM.fit(proj, GROUP, feats, "k_used", order_cols=KEY)
        labelled = fit.assign(proj)
        run = RunFolder(spark, "cluster_with_dataset_settings")
        return run.save(labelled.select("dataset_id", "point_id", "cluster",
                                        F.col("k_used").cast("int"),
                                        F.col("n_used").cast("int").alias("n_components_used")),
                        "labelled")
    finally:
        pm.release()


def local_settings(df: DataFrame) -> DataFrame:
    """A per-dataset settings table as a local DataFrame (one row per dataset)."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def sampled_kmeans(spark: SparkSession, folder: str, fraction: float = 0.4,
                   k: int = 6) -> DataFrame:
    """Fit raw k-means per dataset on a hash sample, then label every current point.

    The sample keeps every point of a dataset under 1,000 points.  Of larger
    ones it keeps a deterministic ``fraction`` (at least 10%), and further
    points by their share of the squared distances from the mean: rare far
    readings decide the cost, so a plain sample must not miss them.  Each point
    then counts for as many as its chance to be kept was small.
    """
    pm = point_models(spark, folder)
    try:
        sizes = pm.points.groupBy(*GROUP).agg(
            F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(f"_m{c}") for c in COORDS],
            sum(F.var_pop(c) for c in COORDS).alias("_v"))
        share = sum((F.col(c) - F.col(f"_m{c}")) ** 2 for c in COORDS) / F.col("_v")
        far = F.when(F.col("_v") > 0, share * fraction).otherwise(0.0)
        u = (F.pmod(F.xxhash64("point_id", F.lit(17)), F.lit(1 << 30)).cast("double")
             / F.lit(float(1 << 30)))
        keep_frac = F.when(F.col("_n") < 1000, F.lit(1.0)).otherwise(F.lit(max(fraction, 0.1)) + far)
        sample = (SC.join_small(pm.points, sizes, GROUP, pm.n_groups(), 8)
                  .where(u < keep_frac)
                  .select(*GROUP, *KEY, *COORDS, (1 / F.least(keep_frac, F.lit(1.0))).alias("_weight")))
        fit = KM.fit(sample, GROUP, COORDS, k, order_cols=KEY, weight="_weight")
        labelled = fit.assign(pm.points)
        # Number clusters by the smallest member over all points, not the sample.
        order = (labelled.groupBy(*GROUP, "cluster").agg(F.min("point_id").alias("m")).toPandas()
                 .sort_values(["dataset_id", "m"]))
        order["new"] = order.groupby("dataset_id").cumcount()
        relabelled = fit.relabel(order[["dataset_id", "cluster", "new"]])
        return relabelled.assign(pm.points).select("dataset_id", "point_id", "cluster", "distance")
    finally:
        pm.release()


def raw_clusters_in_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-space k=6 labels shown in the three principal components."""
    pm = point_models(spark, folder)
    try:
        fit = pm.raw_fit(6)
        both = fit.assign(pm.projected(3))
        run = RunFolder(spark, "raw_clusters_in_projection")
        return run.save(both.select("dataset_id", "point_id", "cluster", *PCS), "labelled")
    finally:
        pm.release()
