"""Jobs that keep what readings were at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orrery.operators import history as HI
from orrery.sources import tables as TB
from orrery.sources.sinks import RunFolder


def reading_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history of all delivered readings, from which any past report can be made again."""
    return RunFolder(spark, "reading_history").save(HI.reading_history(TB.point_rows(spark, folder)), "history")
