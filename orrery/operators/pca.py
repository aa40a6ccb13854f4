"""Principal components per group from a covariance table.

The covariance matrices come from Spark aggregates (one small d x d matrix
per group).  Their eigen-decomposition is a grouped pandas step: each group
holds exactly d*d rows, so no task ever receives data that grows with the
points.  Projection is a plain Spark expression against the loadings,
joined as one small row per group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orrery.operators.scaling import join_small


def fix_sign(vector: np.ndarray) -> np.ndarray:
    """Make the loading of largest magnitude positive (first such dim on a tie)."""
    idx = int(np.argmax(np.abs(vector)))
    return -vector if vector[idx] < 0 else vector


def principal_components(cov: DataFrame, group_cols: list[str],
                         max_components: int | None = None) -> DataFrame:
    """Eigenvectors of each group's covariance, largest eigenvalue first.

    ``cov`` has group columns and ``i``, ``j`` (from 1) and ``c``.  Returns
    group columns, ``component`` (from 1), ``dim``, ``loading``, ``explained``
    (eigenvalue over trace, 0 when the trace is 0) and ``eigenvalue``.
    """
    gfields = [f for f in cov.schema.fields if f.name in group_cols]
    schema = T.StructType(gfields + [
        T.StructField("component", T.IntegerType()), T.StructField("dim", T.IntegerType()),
        T.StructField("loading", T.DoubleType()), T.StructField("explained", T.DoubleType()),
        T.StructField("eigenvalue", T.DoubleType())])

    def decompose(pdf: pd.DataFrame) -> pd.DataFrame:
        d = int(max(pdf["i"].max(), pdf["j"].max()))
        mat = np.zeros((d, d))
        mat[pdf["i"].to_numpy() - 1, pdf["j"].to_numpy() - 1] = pdf["c"].to_numpy()
        mat = (mat + mat.T) / 2.0
        values, vectors = np.linalg.eigh(mat)
        order = np.argsort(-values, kind="stable")
        trace = float(np.trace(mat))
        keep = d if max_components is None else min(d, max_components)
        out = []
        for comp, idx in enumerate(order[:keep], 1):
            vec = fix_sign(vectors[:, idx])
            lam = max(float(values[idx]), 0.0)
            share = lam / trace if trace > 0 else 0.0
            for dim in range(d):
                out.append((comp, dim + 1, float(vec[dim]), share, lam))
        res = pd.DataFrame(out, columns=["component", "dim", "loading", "explained", "eigenvalue"])
        for g in group_cols:
            res.insert(0, g, pdf[g].iloc[0])
        return res[[f.name for f in schema.fields]]

    return cov.groupBy(*group_cols).applyInPandas(decompose, schema)


def loadings_wide(pcs: DataFrame, group_cols: list[str], n: int, d: int) -> DataFrame:
    """One row per group with ``w_c_j`` = loading of component c on dim j."""
    pivot = [F.max(F.when((F.col("component") == c) & (F.col("dim") == j), F.col("loading")))
             .alias(f"w_{c}_{j}") for c in range(1, n + 1) for j in range(1, d + 1)]
    return pcs.where(F.col("component") <= n).groupBy(*group_cols).agg(*pivot)


def project(df: DataFrame, pcs: DataFrame, group_cols: list[str], s_cols: list[str],
            n: int, n_groups: int, out_prefix: str = "pc") -> DataFrame:
    """Add ``pc1..pcn``: dot products of ``s_cols`` with each component.

    Rows of groups without components are dropped.  Components a group lacks
    (fewer than ``n``) give null.
    """
    d = len(s_cols)
    wide = loadings_wide(pcs, group_cols, n, d)
    joined = join_small(df, wide, group_cols, n_groups, n * d)

    def dot(c: int) -> Column:
        total = None
        for j, s in enumerate(s_cols, 1):
            term = F.col(s) * F.col(f"w_{c}_{j}")
            total = term if total is None else total + term
        return total

    return joined.select(*df.columns, *[dot(c).alias(f"{out_prefix}{c}") for c in range(1, n + 1)])
