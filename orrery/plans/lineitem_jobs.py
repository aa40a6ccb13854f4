"""Order-line measures in mixed units: standardising and clustering at volume."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.operators import current as CUR
from orrery.operators import kmeans as KM
from orrery.operators import scaling as SC
from orrery.plans.clustering import local_copy
from orrery.sources import tables as TB

MEASURES = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
SCALED = ["s_quantity", "s_extendedprice", "s_discount", "s_tax"]


def usable_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose four measures are finite; repeated rows stay."""
    li = TB.read_table(spark, folder, "lineitem")
    return li.where(CUR.all_finite(MEASURES)).withColumn("_g", F.lit(0))


def standardized_lines(spark: SparkSession, folder: str) -> DataFrame:
    lines = usable_lines(spark, folder)
    mom = local_copy(SC.moments(lines, ["_g"], MEASURES, with_cov=False))
    return SC.standardize(lines, mom, ["_g"], MEASURES, SCALED, 1)


def standardize_lineitem(spark: SparkSession, folder: str) -> DataFrame:
    return standardized_lines(spark, folder).select("l_orderkey", "l_linenumber", *SCALED)


def cluster_lineitem_measures(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """k-means on the standardised measures; clusters numbered by mean quantity, then price."""
    scaled = standardized_lines(spark, folder)
    fit = KM.fit(scaled, ["_g"], SCALED, k)
    labelled = fit.assign(scaled)
    means = (labelled.groupBy("cluster")
             .agg(F.count(F.lit(1)).alias("n_rows"), *[F.avg(m).alias(m) for m in MEASURES]))
    order = means.toPandas().sort_values(["l_quantity", "l_extendedprice", "cluster"])
    mapping = pd.DataFrame({"cluster": order["cluster"].astype("int64").to_list(),
                            "new": list(range(len(order)))})
    new = spark.createDataFrame(mapping).select(F.col("cluster").cast("int"), F.col("new").cast("int"))
    return (means.join(F.broadcast(new), "cluster")
            .select(F.col("new").alias("cluster"), "n_rows", *MEASURES))
