"""heatwise: temperature-sensor analytics on Spark.

Readings arrive as a table, as message-topic records, as JSON archive files and as CSV
exports. The library brings them into one shape, drops invalid temperatures, derives
rolling per-sensor features, fits and applies an isolation-forest anomaly detector and
stores graded alerts. Every step is a DataFrame transformation, so Spark plans,
partitions and distributes the work.
"""

from heatwise.schemas import FEATURES

__all__ = ["FEATURES"]


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers can run the pandas
    functions of the operators without the package installed on every executor."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
