"""Every state that readings went through, each with the time span in which it was current."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orrery.operators.current import COORDS, all_finite, no_negative_zero

STATE = ["dataset_id", *COORDS, "observed_at"]


def reading_history(rows: DataFrame) -> DataFrame:
    """One row per point and unbroken stretch of time with the same state.

    Deliveries of a point with one ``loaded_at`` are settled as for current versions, so each time has
    one state; a delivery that changes no value begins nothing.  ``valid_from`` is the load that begins
    the stretch, ``valid_to`` the one that ends it, null for the current state.  ``valid`` tells
    whether all coordinates are finite.  Rows without a ``loaded_at`` were never current.
    """
    order = F.struct(*COORDS, "observed_at", "batch", "dataset_id")
    states = (rows.where("loaded_at IS NOT NULL").repartition("point_id").groupBy("point_id", "loaded_at")
              .agg(F.min_by(F.struct(*STATE), order).alias("s"))
              .select("point_id", "loaded_at", "s.dataset_id", *(no_negative_zero(f"s.{c}").alias(c) for c in COORDS),
                      "s.observed_at"))
    by_time = Window.partitionBy("point_id").orderBy("loaded_at")
    state = F.struct(*STATE)
    begins = (states.withColumn("before", F.lag(state).over(by_time)).where(~state.eqNullSafe(F.col("before")))
              .withColumn("valid_to", F.lead("loaded_at").over(by_time)))
    return begins.select("point_id", F.col("loaded_at").alias("valid_from"), "valid_to", *STATE,
                         all_finite().alias("valid"))


def readings_at(history: DataFrame, time: datetime) -> DataFrame:
    """The valid readings that were current at ``time``, from the history alone."""
    at = F.lit(time)
    return (history.where("valid").where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
            .select("point_id", *STATE))
