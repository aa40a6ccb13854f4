"""Per-group moments: means, sample standard deviations and covariances.

One grouped aggregate yields everything the scaler, the correlation matrix
and the principal components need.  Spark's ``avg``, ``stddev_samp`` and
``covar_samp`` merge partial results with centred updates, so they stay
accurate when the mean is large against the spread.  Partial aggregation
runs before the shuffle, so a hot group costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def moments(df: DataFrame, group_cols: list[str], cols: list[str],
            with_cov: bool = True, extra: list[Column] | None = None) -> DataFrame:
    """Wide per-group moments: ``n``, ``mean_i``, ``sd_i`` and ``cov_i_j`` (i < j).

    ``i`` and ``j`` count from 1 in the order of ``cols``.  ``sd_i`` is the
    sample standard deviation, 0 for one row or a constant column.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(cols, 1):
        aggs += [F.avg(c).alias(f"mean_{i}"), F.var_samp(c).alias(f"var_{i}")]
    if with_cov:
        for i, a in enumerate(cols, 1):
            for j, b in enumerate(cols, 1):
                if i < j:
                    aggs.append(F.covar_samp(a, b).alias(f"cov_{i}_{j}"))
    out = df.groupBy(*group_cols).agg(*aggs, *(extra or []))
    for i in range(1, len(cols) + 1):
        out = out.withColumn(f"sd_{i}", F.coalesce(F.sqrt(f"var_{i}"), F.lit(0.0)))
    return out


def join_small(big: DataFrame, small: DataFrame, on: list[str], n_groups_bound: int,
               n_cols: int, how: str = "inner") -> DataFrame:
    """Join a per-group parameter table, broadcast only under a size bound."""
    if n_groups_bound * (n_cols + 2) * 8 <= BROADCAST_LIMIT_BYTES:
        small = F.broadcast(small)
    return big.join(small, on, how)


def scaler_long(mom: DataFrame, group_cols: list[str], d: int) -> DataFrame:
    """One row per group and dim: ``n_points``, ``mean`` and ``sd``."""
    per_dim = F.array(*[F.struct(F.lit(i).alias("dim"), F.col(f"mean_{i}").alias("mean"),
                                 F.col(f"sd_{i}").alias("sd")) for i in range(1, d + 1)])
    return mom.select(*group_cols, F.col("n").alias("n_points"), F.inline(per_dim))


def standardized(x: Column, mean: Column, sd: Column) -> Column:
    """(x - mean) / sd, and 0 where sd is 0."""
    return F.when(sd > 0, (x - mean) / sd).otherwise(F.lit(0.0))


def standardize(df: DataFrame, mom: DataFrame, group_cols: list[str], cols: list[str],
                out_cols: list[str], n_groups: int) -> DataFrame:
    """Add standardised columns ``out_cols`` using each group's mean and sd."""
    d = len(cols)
    params = mom.select(*group_cols, *[f"mean_{i}" for i in range(1, d + 1)],
                        *[f"sd_{i}" for i in range(1, d + 1)])
    joined = join_small(df, params, group_cols, n_groups, 2 * d)
    return joined.select(*df.columns, *[
        standardized(F.col(c), F.col(f"mean_{i}"), F.col(f"sd_{i}")).alias(o)
        for i, (c, o) in enumerate(zip(cols, out_cols), 1)])


def _cov(i: int, j: int) -> Column:
    if i == j:
        return F.col(f"var_{i}")
    a, b = min(i, j), max(i, j)
    return F.col(f"cov_{a}_{b}")


def correlations_long(mom: DataFrame, group_cols: list[str], d: int) -> DataFrame:
    """Pearson correlation and sample covariance for every ordered pair of dims."""
    cells = []
    for i in range(1, d + 1):
        for j in range(1, d + 1):
            ok = (F.col(f"sd_{i}") > 0) & (F.col(f"sd_{j}") > 0) & (F.col("n") >= 2)
            r = F.lit(1.0) if i == j else F.greatest(F.lit(-1.0), F.least(
                F.lit(1.0), _cov(i, j) / (F.col(f"sd_{i}") * F.col(f"sd_{j}"))))
            cells.append(F.struct(F.lit(i).alias("dim_a"), F.lit(j).alias("dim_b"),
                                  F.when(ok, r).alias("corr"), _cov(i, j).alias("covar")))
    return mom.select(*group_cols, F.inline(F.array(*cells)))


def standardized_covariance_long(mom: DataFrame, group_cols: list[str], d: int) -> DataFrame:
    """Covariance matrix of the standardised columns, one row per (i, j).

    Equals cov(x_i, x_j) / (sd_i sd_j); rows and columns of zero-sd dims are
    0, as those dims standardise to 0.  Groups with fewer than two rows are
    left out.
    """
    cells = []
    for i in range(1, d + 1):
        for j in range(1, d + 1):
            ok = (F.col(f"sd_{i}") > 0) & (F.col(f"sd_{j}") > 0)
            v = F.lit(1.0) if i == j else _cov(i, j) / (F.col(f"sd_{i}") * F.col(f"sd_{j}"))
            cells.append(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"),
                                  F.when(ok, v).otherwise(F.lit(0.0)).alias("c")))
    return mom.where("n >= 2").select(*group_cols, F.inline(F.array(*cells)))
