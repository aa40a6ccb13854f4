"""Readers for the input tables, each with its declared schema.

Every table is one Parquet dataset ``<folder>/<name>.parquet``.  Reading with
the declared schema keeps column types stable and lets Spark prune columns
and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COORDS = ["x1", "x2", "x3", "x4", "x5", "x6"]

POINT_ROWS = T.StructType(
    [T.StructField("point_id", T.LongType()), T.StructField("dataset_id", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in COORDS]
    + [T.StructField("observed_at", T.TimestampType()),
       T.StructField("loaded_at", T.TimestampType()),
       T.StructField("batch", T.StringType())])

POINT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("loaded_at", T.TimestampType())])

VECTOR_POINTS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("dataset_id", T.LongType()),
    T.StructField("coords", T.ArrayType(T.DoubleType())),
    T.StructField("observed_at", T.TimestampType())])

DATASETS = T.StructType([
    T.StructField("dataset_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("dims", T.IntegerType()),
    T.StructField("k_hint", T.IntegerType()),
    T.StructField("n_components", T.IntegerType()),
    T.StructField("description", T.StringType()),
    T.StructField("created_at", T.TimestampType())])

MODELS = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("dataset_id", T.LongType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("space", T.StringType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("n_components", T.IntegerType()),
    T.StructField("fitted_at", T.TimestampType()),
    T.StructField("status", T.StringType())])

MODEL_PARAMS = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("slot", T.IntegerType()),
    T.StructField("dim", T.IntegerType()),
    T.StructField("value", T.DoubleType())])

PALETTE_COLOURS = T.StructType([
    T.StructField("palette", T.StringType()),
    T.StructField("slot", T.IntegerType()),
    T.StructField("colour", T.StringType()),
    T.StructField("hex", T.StringType())])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType())])

ORDERS_KEYS = T.StructType([T.StructField("o_orderkey", T.LongType())])

LINEITEM_MEASURES = T.StructType([
    T.StructField("l_orderkey", T.LongType()),
    T.StructField("l_linenumber", T.IntegerType()),
    T.StructField("l_quantity", T.DoubleType()),
    T.StructField("l_extendedprice", T.DoubleType()),
    T.StructField("l_discount", T.DoubleType()),
    T.StructField("l_tax", T.DoubleType())])

SCHEMAS = {
    "point_rows": POINT_ROWS,
    "point_lines": POINT_LINES,
    "vector_points": VECTOR_POINTS,
    "datasets": DATASETS,
    "models": MODELS,
    "model_params": MODEL_PARAMS,
    "palette_colours": PALETTE_COLOURS,
    "embeddings": EMBEDDINGS,
    "orders": ORDERS_KEYS,
    "lineitem": LINEITEM_MEASURES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def point_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "point_rows")


def point_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "point_lines")


def vector_points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vector_points")


def datasets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "datasets")


def models(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "models")


def model_params(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_params")


def palette_colours(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "palette_colours")
