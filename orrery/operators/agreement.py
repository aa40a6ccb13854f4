"""How far two groupings of the same points agree, whatever numbers their labels have."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window


def best_pairs(counts: np.ndarray) -> list[tuple[int, int]]:
    """Pair rows with columns one to one so that the counts of the pairs add up to the most.

    Pairs are added one at a time.  Each new row takes the path of swaps that costs least, with a
    price for every row and column that keeps all costs from turning negative.  Pairs that share
    nothing are left out.
    """
    if counts.shape[0] > counts.shape[1]:
        return sorted((i, j) for j, i in best_pairs(counts.T))
    cost = counts.max(initial=0) - np.asarray(counts, float)
    n, m = cost.shape
    row_price, column_price = np.zeros(n), np.zeros(m)
    owner = np.full(m, -1)
    for new in range(n):
        least, before, done = np.full(m, np.inf), np.full(m, -1), np.zeros(m, bool)
        row, column, way = new, -1, 0.0
        while row >= 0:
            through = way + cost[row] - row_price[row] - column_price
            shorter = ~done & (through < least)
            least[shorter], before[shorter] = through[shorter], column
            column = int(np.where(done, np.inf, least).argmin())
            way, done[column], row = least[column], True, owner[column]
        row_price[new] += way
        for j in np.flatnonzero(done):
            if owner[j] >= 0:
                row_price[owner[j]] += way - least[j]
            column_price[j] -= way - least[j]
        while column >= 0:
            owner[column] = owner[before[column]] if before[column] >= 0 else new
            column = before[column]
    return sorted((int(i), j) for j, i in enumerate(owner) if i >= 0 and counts[i, j] > 0)


def matched_labels(pairs: DataFrame, group_cols: list[str], a: str, b: str) -> DataFrame:
    """For every label ``a`` of a group the label ``b`` paired with it, and ``share_changed``.

    ``pairs`` has a row per group and pair of labels with ``n_points``, as many as the products of
    the two numbers of clusters.  ``share_changed`` is the share of the group's points whose two
    labels are not paired.
    """
    fields = {f.name: f for f in pairs.schema.fields}
    schema = T.StructType([*(fields[c] for c in (*group_cols, a, b)), T.StructField("share_changed", T.DoubleType())])

    def match(pdf: pd.DataFrame) -> pd.DataFrame:
        counts = pdf.pivot(index=a, columns=b, values="n_points").fillna(0)
        found = best_pairs(counts.to_numpy())
        partner = {counts.index[i]: counts.columns[j] for i, j in found}
        out = pd.DataFrame({a: counts.index, b: pd.array([partner.get(x) for x in counts.index], "Int32")})
        total = pdf["n_points"].sum()
        out["share_changed"] = (total - sum(counts.to_numpy()[i, j] for i, j in found)) / total
        for c in group_cols:
            out[c] = pdf[c].iloc[0]
        return out[schema.names]

    return pairs.groupBy(*group_cols).applyInPandas(match, schema)


def adjusted_rand_index(pairs: DataFrame, group_cols: list[str], a: str, b: str) -> DataFrame:
    """``pairs`` with ``agreement``, the adjusted Rand index of each group's two groupings.

    Computed from ``n_points`` of each pair of labels: the pairs of points that both groupings put
    together, against what chance would give.  It is 1 where both put all points or none together.
    """
    def together(n: Column) -> Column:
        return n * (n - 1.0) / 2.0

    def sizes(*labels: str) -> Column:
        return F.sum("n_points").over(Window.partitionBy(*group_cols, *labels))

    whole = Window.partitionBy(*group_cols)
    # A label's size stands on each of its rows and must count once.
    once = lambda label: F.row_number().over(Window.partitionBy(*group_cols, label).orderBy(a, b)) == 1
    rows = pairs.select("*", *(F.when(once(c), together(sizes(c))).otherwise(0.0).alias(f"_{i}") for i, c in enumerate((a, b))),
                        together(sizes()).alias("_all"))
    both, in_a, in_b = F.sum(together(F.col("n_points"))).over(whole), F.sum("_0").over(whole), F.sum("_1").over(whole)
    rows = rows.select(*pairs.columns, "_all", both.alias("_both"), in_a.alias("_a"), in_b.alias("_b"))
    chance = F.col("_a") / F.col("_all") * F.col("_b")
    trivial = (F.col("_a") == F.col("_b")) & ((F.col("_a") == 0) | (F.col("_a") == F.col("_all")))
    index = F.when(trivial, 1.0).otherwise(
        (F.col("_both") - chance) / ((F.col("_a") + F.col("_b")) / 2 - chance))
    return rows.select(*pairs.columns, index.alias("agreement"))
