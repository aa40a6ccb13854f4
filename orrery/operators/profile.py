"""Describing clusters: size, location, spread, shape, and plot-ready views.

Every function takes a labelled DataFrame (group columns, ``cluster`` and
coordinates) and returns a small DataFrame.  Aggregates run with partial
aggregation before the shuffle, and per-cluster top-k views use
``row_number`` filters that Spark turns into a partial top-k per partition,
so a cluster holding a third of all rows never lands whole in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from orrery.operators import scaling as SC


def cluster_sizes(labelled: DataFrame, group_cols: list[str]) -> DataFrame:
    return labelled.groupBy(*group_cols, "cluster").agg(F.count(F.lit(1)).alias("n_points"))


def unpivot(df: DataFrame, keep: list[str], cols: list[str], name: str = "value") -> DataFrame:
    """One row per input row and column of ``cols``: ``dim`` (from 1) and ``name``."""
    cells = F.array(*[F.struct(F.lit(i).alias("dim"), F.col(c).alias(name))
                      for i, c in enumerate(cols, 1)])
    return df.select(*keep, F.inline(cells))


def cluster_spread(labelled: DataFrame, group_cols: list[str], cols: list[str]) -> DataFrame:
    """Least, greatest, sample sd and population excess kurtosis per cluster and dim."""
    aggs = []
    for i, c in enumerate(cols, 1):
        aggs += [F.min(c).alias(f"lo_{i}"), F.max(c).alias(f"hi_{i}"),
                 F.stddev_samp(c).alias(f"sd_{i}"), F.kurtosis(c).alias(f"k_{i}"),
                 F.var_pop(c).alias(f"v_{i}")]
    wide = labelled.groupBy(*group_cols, "cluster").agg(*aggs)
    cells = F.array(*[F.struct(
        F.lit(i).alias("dim"), F.col(f"lo_{i}").alias("lo"), F.col(f"hi_{i}").alias("hi"),
        F.col(f"sd_{i}").alias("sd"),
        F.when(F.col(f"v_{i}") > 0, F.col(f"k_{i}")).alias("kurt"))
        for i in range(1, len(cols) + 1)])
    return wide.select(*group_cols, "cluster", F.inline(cells))


SHAPE_SCHEMA_FIELDS = [
    T.StructField("cluster", T.IntegerType()), T.StructField("n_points", T.LongType()),
    T.StructField("n_axes", T.IntegerType()), T.StructField("elongation", T.DoubleType()),
    T.StructField("kappa", T.DoubleType()), T.StructField("shape", T.StringType())]


def name_shape(n: int, d: int, eig: np.ndarray, kurt: list, axis_share: float = 0.01,
               star_kappa: float = 1.0, box_kappa: float = -1.0, round_limit: float = 1.5):
    """Shape rule: axes above ``axis_share`` of the largest eigenvalue, then kurtosis."""
    vals = [k for k in kurt if k is not None and not np.isnan(k)]
    kappa = float(np.mean(vals)) if vals else None
    lam = np.sort(eig)[::-1]
    if n <= d or not lam[0] > 0:
        return None, None, kappa, "undetermined"
    m = int(np.sum(lam >= axis_share * lam[0]))
    elong = float(np.sqrt(lam[0] / lam[m - 1]))
    if m == 1:
        shape = "line"
    elif m < d:
        shape = "slab"
    elif kappa is not None and kappa > star_kappa:
        shape = "star"
    elif kappa is not None and kappa < box_kappa:
        shape = "rectangle"
    elif elong <= round_limit:
        shape = "sphere"
    else:
        shape = "ellipse"
    return m, elong, kappa, shape


def cluster_shapes(labelled: DataFrame, group_cols: list[str], cols: list[str]) -> DataFrame:
    """Name each cluster's shape from its covariance eigenvalues and kurtosis."""
    return located_shapes(labelled, group_cols, cols).drop(*cols)


def located_shapes(labelled: DataFrame, group_cols: list[str], cols: list[str]) -> DataFrame:
    """The shape of each cluster and the means of ``cols``.

    One grouped aggregate gives every cluster's covariance matrix and
    per-coordinate kurtosis; a pandas step over those one-row-per-cluster
    results computes the eigenvalues (d x d per cluster, never the members).
    """
    d = len(cols)
    kurt = [F.when(F.var_pop(c) > 0, F.kurtosis(c)).alias(f"kurt_{i}") for i, c in enumerate(cols, 1)]
    wide = SC.moments(labelled, [*group_cols, "cluster"], cols, extra=kurt)
    gfields = [f for f in labelled.schema.fields if f.name in group_cols]
    schema = T.StructType(gfields + SHAPE_SCHEMA_FIELDS + [T.StructField(c, T.DoubleType()) for c in cols])
    names = [f.name for f in schema.fields]

    def shapes(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                r = row._asdict()
                cov = np.zeros((d, d))
                for i in range(1, d + 1):
                    for j in range(1, d + 1):
                        if i == j:
                            v = r[f"var_{i}"]
                        else:
                            v = r[f"cov_{min(i, j)}_{max(i, j)}"]
                        cov[i - 1, j - 1] = 0.0 if v is None or pd.isna(v) else v
                n = int(r["n"])
                eig = np.linalg.eigvalsh(cov) if n >= 2 else np.zeros(d)
                ks = [None if pd.isna(r[f"kurt_{i}"]) else float(r[f"kurt_{i}"]) for i in range(1, d + 1)]
                m, elong, kappa, shape = name_shape(n, d, eig, ks)
                out.append([*[r[g] for g in group_cols], int(r["cluster"]), n, m, elong, kappa, shape,
                            *[r[f"mean_{i}"] for i in range(1, d + 1)]])
            res = pd.DataFrame(out, columns=names)
            res["n_axes"] = res["n_axes"].astype("Int32")
            yield res

    return wide.mapInPandas(shapes, schema)


def cluster_report(labelled: DataFrame, group_cols: list[str], cols: list[str],
                   palette: DataFrame, palette_name: str = "dusk") -> DataFrame:
    """One row per cluster: colour, size, mean location and shape from one labelling."""
    shapes = located_shapes(labelled, group_cols, cols)
    colours = (palette.where(F.col("palette") == palette_name)
               .groupBy("slot").agg(F.min("colour").alias("colour"), F.min("hex").alias("hex")))
    out = shapes.join(F.broadcast(colours), F.col("cluster") == F.col("slot"), "left")
    return out.select(*group_cols, "cluster", "colour", "hex", "n_points", *cols,
                      "n_axes", "elongation", "shape")


def compare_clusterings(df: DataFrame, group_cols: list[str], a: str, b: str) -> DataFrame:
    """Cross-count two labellings; mark each ``a`` label's best-matching ``b`` label."""
    pairs = (df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
             .groupBy(*group_cols, F.col(a).alias("label_a"), F.col(b).alias("label_b"))
             .agg(F.count(F.lit(1)).alias("n_points")))
    best = Window.partitionBy(*group_cols, "label_a").orderBy(F.col("n_points").desc(), "label_b")
    return pairs.withColumn("is_best_match", F.row_number().over(best) == 1)


def utc_month(ts: Column) -> Column:
    day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
    return F.trunc(day, "month")


def cluster_sizes_by_month(labelled: DataFrame, group_cols: list[str]) -> DataFrame:
    counts = (labelled.withColumn("month", utc_month(F.col("observed_at")))
              .groupBy(*group_cols, "cluster", "month").agg(F.count(F.lit(1)).alias("n_points")))
    total = F.sum("n_points").over(Window.partitionBy(*group_cols, "month"))
    return counts.withColumn("share", F.col("n_points") / total)


def far_points(labelled: DataFrame, group_cols: list[str], key: str, n_groups: int,
               factor: float = 3.0) -> DataFrame:
    """Members farther than ``factor`` times their cluster's RMS distance."""
    rms = (labelled.groupBy(*group_cols, "cluster")
           .agg(F.sqrt(F.avg(F.col("distance") * F.col("distance"))).alias("rms")))
    joined = SC.join_small(labelled, rms, [*group_cols, "cluster"], n_groups * 64, 1)
    return (joined.where((F.col("rms") > 0) & (F.col("distance") > F.lit(factor) * F.col("rms")))
            .select(*group_cols, key, "cluster", "distance", "rms",
                    (F.col("distance") / F.col("rms")).alias("ratio")))


def top_per_cluster(labelled: DataFrame, group_cols: list[str], order: list[Column],
                    n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` members of each cluster by ``order`` (partial top-k per partition)."""
    w = Window.partitionBy(*group_cols, "cluster").orderBy(*order)
    return labelled.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def coordinate_histograms(labelled: DataFrame, group_cols: list[str], cols: list[str],
                          n_groups: int, bins: int = 20) -> DataFrame:
    """Equal-width bins over [lo, hi] of every cluster and coordinate."""
    long = unpivot(labelled, [*group_cols, "cluster"], cols, "x")
    keys = [*group_cols, "cluster", "dim"]
    ranges = long.groupBy(*keys).agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    joined = SC.join_small(long, ranges, keys, n_groups * 64 * len(cols), 2)
    width = F.col("hi") - F.col("lo")
    raw_bin = F.floor(F.lit(float(bins)) * (F.col("x") - F.col("lo")) / width).cast("int")
    b = F.when(width > 0, F.least(raw_bin, F.lit(bins - 1))).otherwise(F.lit(0))
    counts = (joined.withColumn("bin", b).groupBy(*keys, "bin", "lo", "hi")
              .agg(F.count(F.lit(1)).alias("n_points")))

    def edge(i: Column) -> Column:
        return F.col("lo") + i * width / F.lit(float(bins))

    return counts.select(*keys, "bin", edge(F.col("bin")).alias("bin_lo"),
                         edge(F.col("bin") + 1).alias("bin_hi"), "n_points")


def projection_density(labelled: DataFrame, group_cols: list[str], pcs: list[str],
                       cell: float = 0.25) -> DataFrame:
    cells = [F.floor(F.col(p) / F.lit(cell)).cast("int").alias(f"cell_{i}")
             for i, p in enumerate(pcs, 1)]
    return (labelled.select(*group_cols, "cluster", *cells)
            .groupBy(*group_cols, "cluster", *[f"cell_{i}" for i in range(1, len(pcs) + 1)])
            .agg(F.count(F.lit(1)).alias("n_points")))


def silhouette(labelled: DataFrame, group_cols: list[str], key: str, cols: list[str],
               sample_per_cluster: int = 1000, seed: int = 11) -> DataFrame:
    """Mean silhouette per cluster and per group (``cluster`` null), approximately.

    Mean distances from a point to each cluster are taken over a fixed hash
    sample of at most ``sample_per_cluster`` members per cluster (all members
    of smaller clusters, where the result is exact).  The sample is
    broadcast; points are scored in Arrow batches with NumPy, so the work is
    linear in the number of points.
    """
    spark = labelled.sparkSession
    h = F.xxhash64(F.col(key), F.lit(seed))
    w = Window.partitionBy(*group_cols, "cluster").orderBy(h, F.col(key))
    sample = (labelled.withColumn("_rk", F.row_number().over(w))
              .where(F.col("_rk") <= sample_per_cluster)
              .select(*group_cols, "cluster", key, *cols).toPandas())
    sizes = labelled.groupBy(*group_cols, "cluster").agg(F.count(F.lit(1)).alias("n")).toPandas()
    ref = {}
    for gkey, part in sample.groupby(group_cols):
        gkey = gkey if isinstance(gkey, tuple) else (gkey,)
        ref[gkey] = (part[cols].to_numpy(float), part["cluster"].to_numpy(int),
                     part[key].to_numpy())
    size = {(tuple(r[g] for g in group_cols), int(r["cluster"])): int(r["n"])
            for _, r in sizes.iterrows()}
    shared = spark.sparkContext.broadcast((ref, size))
    gfields = [f for f in labelled.schema.fields if f.name in group_cols]
    schema = T.StructType(gfields + [T.StructField("cluster", T.IntegerType()),
                                     T.StructField("s", T.DoubleType())])

    def score(batches):
        ref_, size_ = shared.value
        for pdf in batches:
            out = []
            for gkey, part in pdf.groupby(group_cols):
                gkey = gkey if isinstance(gkey, tuple) else (gkey,)
                xs, labels, ids = ref_[gkey]
                x = part[cols].to_numpy(float)
                own = part["cluster"].to_numpy(int)
                me = part[key].to_numpy()
                s = _silhouettes(x, own, me, xs, labels, ids, gkey, size_)
                res = pd.DataFrame({"cluster": own.astype("int32"), "s": s})
                for g, v in zip(group_cols, gkey):
                    res.insert(0, g, v)
                out.append(res[[f.name for f in schema.fields]])
            if out:
                yield pd.concat(out, ignore_index=True)

    scored = labelled.select(*group_cols, "cluster", key, *cols).mapInPandas(score, schema)
    return (scored.rollup(*group_cols, "cluster")
            .agg(F.count(F.lit(1)).alias("n_points"), F.avg("s").alias("silhouette"))
            .where(F.col(group_cols[0]).isNotNull()))


def _silhouettes(x, own, me, xs, labels, ids, gkey, size, chunk: int = 512) -> np.ndarray:
    """Silhouette of each row of ``x`` against the reference sample ``xs``."""
    clusters = np.unique(labels)
    onehot = (labels[:, None] == clusters[None, :]).astype(float)
    ref_counts = onehot.sum(axis=0)
    y2 = np.einsum("ij,ij->i", xs, xs)
    out = np.zeros(len(x))
    for lo in range(0, len(x), chunk):
        xc = x[lo:lo + chunk]
        d2 = np.einsum("ij,ij->i", xc, xc)[:, None] - 2.0 * xc @ xs.T + y2[None, :]
        dist = np.sqrt(np.maximum(d2, 0.0))
        self_hit = me[lo:lo + chunk, None] == ids[None, :]
        dist[self_hit] = 0.0
        sums = dist @ onehot
        counts = np.tile(ref_counts, (len(xc), 1)) - self_hit.astype(float) @ onehot
        with np.errstate(invalid="ignore", divide="ignore"):
            means = np.where(counts > 0, sums / np.maximum(counts, 1.0), np.nan)
        for i in range(len(xc)):
            c_own = int(own[lo + i])
            if size.get((gkey, c_own), 0) <= 1:
                continue
            ci = int(np.searchsorted(clusters, c_own))
            if ci >= len(clusters) or clusters[ci] != c_own:
                continue
            a = means[i, ci]
            others = np.delete(means[i], ci)
            others = others[~np.isnan(others)]
            if len(others) == 0 or np.isnan(a):
                continue
            b = others.min()
            top = max(a, b)
            out[lo + i] = (b - a) / top if top > 0 else 0.0
    return out
