"""Helpers shared by the operators on training text."""

from __future__ import annotations

import sys
import types
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.session import work_dir

#: Rows of an Arrow batch that Python steps hand back at once.
ROWS_OUT = 2000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    Later steps then start from stored rows: they survive lost executors and
    do not repeat what led to them.
    """
    path = f"{work_dir(df.sparkSession, name)}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id`` and ``text`` with null texts as empty ones, and the named further columns."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"), *more)


def worker_state() -> dict:
    """A dict that lives as long as the Python worker and is shared by its tasks."""
    module = sys.modules.setdefault("orrery_worker_state", types.ModuleType("orrery_worker_state"))
    return module.__dict__.setdefault("state", {})


def free_worker() -> None:
    """Drop what tasks of earlier steps left in this Python worker, which outlives them."""
    worker_state().clear()
    pa.default_memory_pool().release_unused()


def in_slices(batches: Iterable[pa.RecordBatch], most_bytes: int = 8 << 20
              ) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of about ``most_bytes``, one row at least."""
    for batch in batches:
        if batch.num_rows:
            step = max(1, int(batch.num_rows * most_bytes / max(batch.nbytes, 1)))
            for start in range(0, batch.num_rows, step):
                yield batch.slice(start, step)
