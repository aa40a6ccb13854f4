"""Delimited text as a source and a sink.

Text files are read with an explicit one-string schema (one record per
line, no inference) and written with ``DataFrameWriter.text``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orrery.functions import parsing as P

LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan text files under ``path``, one row per line, with its file name.

    Lines are untouched apart from the line terminator Spark strips.
    """
    return (spark.read.schema(LINE_SCHEMA).text(path)
            .withColumn("file_name", F.col("_metadata.file_path")))


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Lines of all text files below ``path``, in folders of any depth, with their file names."""
    return (spark.read.schema(LINE_SCHEMA).option("recursiveFileLookup", "true").text(path)
            .withColumn("file_name", F.col("_metadata.file_path")))


def write_lines(df: DataFrame, line: Column, path: str) -> None:
    """Write one text line per row of ``df``; ``line`` renders the row."""
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def points_as_lines(cols: list[str], sep: str = ", ") -> Column:
    """One text line per row: ``cols`` in decimal, each reading back to the same value."""
    return F.concat_ws(sep, *[F.col(c).cast("string") for c in cols])


def parse_points(lines: DataFrame, names: list[str], value_col: str = "value") -> DataFrame:
    """Parse lines with the token and number rules into ``names`` (one token each).

    Adds ``reason`` (null for an accepted line) and one double column per name.
    """
    tokens = P.remove_commas(P.tokenize(F.col(value_col)))
    parsed = lines.withColumn("_tokens", tokens).withColumn(
        "reason", P.line_reason(F.col("_tokens"), len(names)))
    values = [P.token_to_double(F.get(F.col("_tokens"), i)).alias(n) for i, n in enumerate(names)]
    return parsed.select(*lines.columns, "reason", *values)
