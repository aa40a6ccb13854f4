"""Clustering jobs over per-dataset point tables.

:class:`PointModels` holds one table of points (one row per point, grouped by
dataset) and fits, once each and on demand, the models every job needs:

* the scaler (mean and sample sd per dataset and coordinate),
* the principal components of the standardised coordinates,
* k-means in raw space and in component space.

Fitted parameters are model-sized and are kept as small local DataFrames,
so later steps never recompute the aggregates behind them.  Labelled
outputs are computed from the same point table with broadcast joins against
those small tables, so two labellings of one point need no join on the
point key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.operators import kmeans as KM
from orrery.operators import pca as PCA
from orrery.operators import scaling as SC
from orrery.session import keep_for_reuse

COORDS = ["x1", "x2", "x3", "x4", "x5", "x6"]
SCALED = ["s1", "s2", "s3", "s4", "s5", "s6"]


def local_copy(df: DataFrame) -> DataFrame:
    """Materialise a model-sized result as a local DataFrame (cuts its lineage)."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


@dataclass
class PointModels:
    """Models fitted on one point table, grouped by ``group_cols``.

    ``points`` must hold the group columns, the key columns and the
    coordinate columns.  It is kept for reuse (persisted locally, a reliable
    checkpoint on a cluster); call :meth:`release` when done.
    """

    points: DataFrame
    group_cols: list[str] = field(default_factory=lambda: ["dataset_id"])
    key_cols: list[str] = field(default_factory=lambda: ["point_id"])
    coords: list[str] = field(default_factory=lambda: list(COORDS))
    seed: int = 42
    _cache: dict = field(default_factory=dict)

    def __post_init__(self):
        self.points = keep_for_reuse(self.points)

    def release(self) -> None:
        self.points.unpersist()
        for v in self._cache.values():
            if isinstance(v, DataFrame):
                v.unpersist()

    @property
    def spark(self):
        return self.points.sparkSession

    # -- scaler and components ------------------------------------------
    def moments(self) -> DataFrame:
        if "moments" not in self._cache:
            mom = SC.moments(self.points, self.group_cols, self.coords)
            self._cache["moments"] = local_copy(mom)
        return self._cache["moments"]

    def n_groups(self) -> int:
        if "n_groups" not in self._cache:
            self._cache["n_groups"] = self.moments().count()
        return self._cache["n_groups"]

    def scaler(self) -> DataFrame:
        return SC.scaler_long(self.moments(), self.group_cols, len(self.coords))

    def standardized(self, df: DataFrame | None = None) -> DataFrame:
        df = self.points if df is None else df
        return SC.standardize(df, self.moments(), self.group_cols, self.coords,
                              SCALED[:len(self.coords)], self.n_groups())

    def components(self) -> DataFrame:
        """All components of each group's standardised covariance (groups of 2+ points)."""
        if "components" not in self._cache:
            cov = SC.standardized_covariance_long(self.moments(), self.group_cols, len(self.coords))
            self._cache["components"] = local_copy(PCA.principal_components(cov, self.group_cols))
        return self._cache["components"]

    def projected(self, n: int = 3, per_group_n: DataFrame | None = None) -> DataFrame:
        """Points with standardised ``s*`` and component ``pc1..pcn`` columns.

        With ``per_group_n`` (group columns and ``n_used``), components past a
        group's own count are written as 0 so distances ignore them.
        """
        s = self.standardized()
        out = PCA.project(s, self.components(), self.group_cols, SCALED[:len(self.coords)],
                          n, self.n_groups())
        if per_group_n is not None:
            out = SC.join_small(out, per_group_n, self.group_cols, self.n_groups(), 1)
            out = out.select(*[c for c in out.columns if not c.startswith("pc")],
                             *[F.when(F.lit(c) <= F.col("n_used"), F.col(f"pc{c}"))
                               .otherwise(F.lit(0.0)).alias(f"pc{c}") for c in range(1, n + 1)])
        return out

    # -- k-means -----------------------------------------------------------
    def raw_fit(self, k: int | str = 6, points: DataFrame | None = None) -> KM.KMeansFit:
        key = ("raw", k)
        if key not in self._cache:
            self._cache[key] = KM.fit(self.points if points is None else points, self.group_cols,
                                      self.coords, k, order_cols=self.key_cols, seed=self.seed)
        return self._cache[key]

    def reduced_fit(self, k: int | str = 5, n: int = 3,
                    per_group_n: DataFrame | None = None,
                    points: DataFrame | None = None) -> KM.KMeansFit:
        key = ("pca", k, n, per_group_n is not None)
        if key not in self._cache:
            proj = self.projected(n, per_group_n) if points is None else points
            self._cache[key] = KM.fit(proj, self.group_cols, [f"pc{c}" for c in range(1, n + 1)],
                                      k, order_cols=self.key_cols, seed=self.seed)
        return self._cache[key]

    def scaled_fit(self, k: int = 5) -> KM.KMeansFit:
        key = ("scaled", k)
        if key not in self._cache:
            self._cache[key] = KM.fit(self.standardized(), self.group_cols, SCALED[:len(self.coords)],
                                      k, order_cols=self.key_cols, seed=self.seed)
        return self._cache[key]

    # -- labelled tables ---------------------------------------------------
    def reduced_labelled(self, k: int = 5, n: int = 3) -> DataFrame:
        """Points with ``pc1..pcn``, ``cluster`` and ``distance`` in component space."""
        fit = self.reduced_fit(k, n)
        return fit.assign(self.projected(n))

    def raw_labelled(self, k: int = 6, df: DataFrame | None = None) -> DataFrame:
        """Points with raw-space ``cluster`` and ``distance``."""
        return self.raw_fit(k).assign(self.points if df is None else df)
