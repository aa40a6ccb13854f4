"""The cluster report over everything delivered: typed readings and text lines together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.operators import current as CUR
from orrery.operators import lines as LN
from orrery.operators import profile as PR
from orrery.operators.units import repair_units
from orrery.plans.clustering import COORDS, PointModels
from orrery.plans.saved_fits import GROUP, fit_by_coordinates
from orrery.plans.text_jobs import ingest
from orrery.sources import tables as TB
from orrery.sources.sinks import RunFolder


def delivered_readings(spark: SparkSession, folder: str, run: RunFolder) -> DataFrame:
    """Usable readings of both feeds: dataset_id, x1..x6 and ``from_line``.

    Lines with plain numbers are recovered, and files delivered again under another name are left out.
    What stays unusable is stored with its reason.
    """
    versions = run.save(CUR.chosen_versions(TB.point_rows(spark, folder)), "versions")
    run.save(CUR.problems_of(versions), "unusable_rows")
    accepted, rejected = ingest(spark, folder, run)
    recovered = run.save(LN.recovered_rows(rejected), "recovered")
    run.save(rejected.join(recovered.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti"),
             "unusable_lines")
    columns = [*GROUP, *(CUR.no_negative_zero(c) for c in COORDS)]
    lines = accepted.select("file_name", *GROUP, *COORDS).union(recovered.select("file_name", *GROUP, *COORDS))
    again = LN.redelivered_files(TB.point_lines(spark, folder)).select("file_name")
    return (versions.where("valid").select(*columns, F.lit(False).alias("from_line"))
            .union(lines.join(again, "file_name", "left_anti").select(*columns, F.lit(True))))


def full_cluster_report(spark: SparkSession, folder: str, palette: str = "dusk") -> DataFrame:
    """One row per dataset and cluster of all readings, wrong units scaled back first.

    Each dataset is standardised, reduced to three components and clustered with k=5.  The fit sees
    coordinates and how often each occurs, so it does not matter which feed a reading came by.
    Clusters are numbered by their smallest member, compared by (x1, ..., x6).
    """
    run = RunFolder(spark, "full_cluster_report")
    delivered = run.save(delivered_readings(spark, folder, run), "delivered")
    was = [F.col(c).alias(f"delivered_{c}") for c in COORDS]
    points = run.save(repair_units(delivered.select("*", *was)), "readings")
    run.save(points.where("repaired"), "repaired")
    pm = PointModels(points.select(*GROUP, "from_line", "repaired", *COORDS), key_cols=COORDS)
    try:
        labelled = run.save(fit_by_coordinates(pm).label(pm.points), "labelled")
    finally:
        pm.release()
    report = PR.cluster_report(labelled, GROUP, COORDS, TB.palette_colours(spark, folder), palette)
    counts = labelled.groupBy(*GROUP, "cluster").agg(F.count_if("from_line").alias("n_lines"),
                                                    F.count_if("repaired").alias("n_repaired"))
    return report.join(counts, [*GROUP, "cluster"]).select(
        *GROUP, "cluster", "colour", "n_points", "n_lines", "n_repaired", *COORDS, "n_axes", "elongation", "shape")
