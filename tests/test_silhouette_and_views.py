"""Silhouettes against an exact computation, and the per-cluster top-k views, on made-up points."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orrery.operators import profile as PR


def exact_silhouettes(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    dist = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    out = np.zeros(len(x))
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() <= 1:
            continue
        a = dist[i, own].sum() / (own.sum() - 1)
        b = min(dist[i, labels == c].mean() for c in np.unique(labels) if c != labels[i])
        out[i] = (b - a) / max(a, b)
    return out


@pytest.fixture(scope="module")
def labelled(spark):
    rng = np.random.default_rng(11)
    frames = []
    for g in (1, 2):
        centres = rng.uniform(0, 20, (3, 2))
        x = np.vstack([c + rng.normal(0, 2.0, (40, 2)) for c in centres] + [centres[0] + 30])
        lab = np.r_[np.repeat([0, 1, 2], 40), 3]
        frames.append(pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "cluster": lab, "g": g}))
    pdf = pd.concat(frames, ignore_index=True)
    pdf["id"] = np.arange(len(pdf), dtype="int64")
    pdf["distance"] = rng.uniform(0, 1, len(pdf))
    return pdf, spark.createDataFrame(pdf)


def test_silhouette_exact_for_small_clusters(labelled):
    pdf, df = labelled
    got = PR.silhouette(df, ["g"], "id", ["a", "b"]).toPandas()
    for g, part in pdf.groupby("g"):
        s = exact_silhouettes(part[["a", "b"]].to_numpy(), part["cluster"].to_numpy())
        mine = got[got.g == g]
        assert abs(mine[mine.cluster.isna()]["silhouette"].iloc[0] - s.mean()) < 1e-9
        for c in range(4):
            want = s[part["cluster"].to_numpy() == c].mean()
            row = mine[mine.cluster == c].iloc[0]
            assert abs(row["silhouette"] - want) < 1e-9
            assert row["n_points"] == (part.cluster == c).sum()


def test_top_per_cluster_keeps_smallest(labelled):
    pdf, df = labelled
    top = PR.top_per_cluster(df, ["g"], [F.col("distance"), F.col("id")], 5).toPandas()
    for (g, c), part in pdf.groupby(["g", "cluster"]):
        want = part.sort_values(["distance", "id"]).head(5)["id"].tolist()
        got = top[(top.g == g) & (top.cluster == c)].sort_values("rank")["id"].tolist()
        assert got == want
