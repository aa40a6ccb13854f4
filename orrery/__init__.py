"""orrery: find and describe groups in numeric readings with Spark.

Readings arrive as typed rows or as delimited text.  The library reduces them
to one current version per point, standardises them, projects them onto
principal components, groups them with k-means and describes every group
(size, location, spread, shape), all per dataset and all as DataFrame jobs.
Only model-sized numbers (means, covariance matrices, centroids) ever reach
the Spark driver.
"""

from orrery.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]


def _ship_by_value() -> None:
    """Pickle this package's functions by value.

    Grouped pandas steps then run on executors where the package is not
    installed; on a cluster that ships it with ``--py-files`` this is harmless.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
