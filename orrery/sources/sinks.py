"""Table sinks: Parquet tables under a job's run folder.

A job writes its outputs (labelled points, quarantine tables, models) with
Spark's commit protocol, so a failed job leaves no partial table, and
returns the table read back: the caller gets exactly what was stored, and
the returned plan no longer depends on the job's lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orrery.session import work_dir


class RunFolder:
    """The folder of one run of one job, under the shared checkpoint root."""

    def __init__(self, spark: SparkSession, job: str, path: str | None = None):
        self.spark = spark
        self.path = path or work_dir(spark, job)

    def table(self, name: str) -> str:
        return f"{self.path}/{name}"

    def read(self, name: str) -> DataFrame:
        """Table ``name`` of this run, or of an earlier run with the same path."""
        return self.spark.read.parquet(self.table(name))

    def save(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as table ``name`` and return it read back."""
        path = self.table(name)
        if partition_by:
            # Rows of one folder go to few tasks (few files per folder);
            # adaptive execution splits a hot folder over several tasks and
            # merges small ones.
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        back = self.spark.read.schema(df.schema).parquet(path)
        return back.select(*df.columns)
