"""Typed readings: one current version per point, quarantine and data checks.

A point can be delivered several times: exact repeats, and corrected
re-deliveries with a later ``loaded_at``.  The chosen version of a point is
the row with the latest ``loaded_at``; ties go to the smallest
``(x1..x6, observed_at, batch)`` with nulls first and NaN above every number
(Spark's own ordering).  The chosen version is valid when all six
coordinates are finite numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orrery.functions.parsing import finite

COORDS = ["x1", "x2", "x3", "x4", "x5", "x6"]
ROW_COLS = ["point_id", "dataset_id", *COORDS, "observed_at", "loaded_at", "batch"]
_INF = float("inf")


def version_order() -> Column:
    """Sort key whose minimum is the chosen version of a point."""
    return F.struct((-F.unix_micros("loaded_at")).alias("t"),
                    *[F.col(c) for c in COORDS], F.col("observed_at"), F.col("batch"))


def all_finite(cols: list[str] = COORDS) -> Column:
    cond = finite(F.col(cols[0]))
    for c in cols[1:]:
        cond = cond & finite(F.col(c))
    return cond


def no_negative_zero(c: str) -> Column:
    """The value with -0.0 written as 0.0."""
    return F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)).alias(c)


def chosen_versions(rows: DataFrame) -> DataFrame:
    """One row per point_id: its chosen version, ``n_versions`` and ``valid``.

    Rows are hash-partitioned once on ``point_id``; both the exact-repeat
    removal and the choice then run inside those partitions without another
    shuffle.  ``point_id`` has high cardinality, so no task holds a hot key.
    """
    distinct_rows = rows.select(*ROW_COLS).repartition("point_id").dropDuplicates()
    chosen = distinct_rows.groupBy("point_id").agg(
        F.min_by(F.struct(*ROW_COLS[1:]), version_order()).alias("c"),
        F.count(F.lit(1)).cast("int").alias("n_versions"))
    return chosen.select("point_id", "c.*", "n_versions").withColumn("valid", all_finite())


def current_point_rows(rows: DataFrame) -> DataFrame:
    """The valid current version of every point, with ``n_versions``."""
    versions = chosen_versions(rows)
    return (versions.where("valid")
            .select("point_id", "dataset_id", *[no_negative_zero(c) for c in COORDS],
                    "observed_at", "loaded_at", "batch", "n_versions"))


def point_row_problems(rows: DataFrame) -> DataFrame:
    """Points whose chosen version is unusable, with the reason and bad-value count."""
    return problems_of(chosen_versions(rows))


def problems_of(versions: DataFrame) -> DataFrame:
    """Quarantine rows for the chosen versions (from :func:`chosen_versions`) that are invalid."""
    versions = versions.where(~F.col("valid"))
    n_null = sum(F.col(c).isNull().cast("int") for c in COORDS)
    n_nan = sum(F.coalesce(F.isnan(c), F.lit(False)).cast("int") for c in COORDS)
    n_bad = sum((~finite(F.col(c))).cast("int") for c in COORDS)
    reason = (F.when(n_null == len(COORDS), "all_null").when(n_null > 0, "null")
              .when(n_nan > 0, "nan").otherwise("infinite"))
    return versions.select("point_id", "dataset_id", "loaded_at", reason.alias("reason"),
                           n_bad.cast("int").alias("n_bad"))


def duplicate_readings(rows: DataFrame) -> DataFrame:
    """Points delivered more than once: exact repeats versus corrected versions."""
    per_row = (rows.select(*ROW_COLS).repartition("point_id")
               .groupBy(*ROW_COLS).agg(F.count(F.lit(1)).alias("n")))
    return (per_row.groupBy("point_id").agg(
                F.min("dataset_id").alias("dataset_id"),
                F.sum("n").alias("n_rows"),
                F.count(F.lit(1)).alias("n_versions"),
                F.count_distinct(F.struct(*COORDS)).alias("n_coordinate_versions"),
                F.min("loaded_at").alias("first_loaded_at"),
                F.max("loaded_at").alias("last_loaded_at"))
            .where("n_rows >= 2")
            .withColumn("changed", F.col("n_coordinate_versions") > 1))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def late_rows_report(rows: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Rows, late rows and the largest delay per dataset and observation day."""
    delay = F.unix_micros("loaded_at") - F.unix_micros("observed_at")
    limit = late_after_hours * 3_600_000_000
    return (rows.withColumn("day", utc_date(F.col("observed_at")))
            .groupBy("dataset_id", "day")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(delay > limit).alias("n_late"),
                 F.max(F.floor(delay / F.lit(1_000_000))).cast("bigint").alias("max_delay_seconds")))


def dimension_profile(rows: DataFrame) -> DataFrame:
    """Bad-value counts and finite-value statistics per dataset and coordinate.

    One wide aggregate per dataset (partial aggregation before the shuffle),
    then the small result is turned into one row per coordinate.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in COORDS:
        x = F.col(c)
        good = F.when(finite(x), x)
        aggs += [F.count_if(x.isNull()).alias(f"{c}_null"),
                 F.count_if(F.isnan(x)).alias(f"{c}_nan"),
                 F.count_if(F.abs(x) == F.lit(_INF)).alias(f"{c}_inf"),
                 F.count_if(x == 0).alias(f"{c}_zero"),
                 F.min(good).alias(f"{c}_min"), F.max(good).alias(f"{c}_max"),
                 F.avg(good).alias(f"{c}_mean"), F.stddev_samp(good).alias(f"{c}_sd")]
    wide = rows.groupBy("dataset_id").agg(*aggs)
    per_dim = F.array(*[F.struct(
        F.lit(i + 1).alias("dim"), F.col(f"{c}_null").alias("n_null"),
        F.col(f"{c}_nan").alias("n_nan"), F.col(f"{c}_inf").alias("n_infinite"),
        F.col(f"{c}_zero").alias("n_zero"), F.col(f"{c}_min").alias("min"),
        F.col(f"{c}_max").alias("max"), F.col(f"{c}_mean").alias("mean"),
        F.col(f"{c}_sd").alias("sd")) for i, c in enumerate(COORDS)])
    return (wide.select("dataset_id", "n_rows", F.inline(per_dim))
            .select("dataset_id", "dim", "n_rows", "n_null", "n_nan", "n_infinite", "n_zero",
                    "min", "max", "mean", "sd"))


def approx_distinct_points(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact usable-row count and estimated distinct coordinate tuples per dataset."""
    usable = rows.where(all_finite())
    return (usable.groupBy("dataset_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.approx_count_distinct(F.xxhash64(*[no_negative_zero(c) for c in COORDS]), rsd)
                 .alias("n_distinct"))
            .withColumn("n_distinct", F.least("n_distinct", "n_rows")))
