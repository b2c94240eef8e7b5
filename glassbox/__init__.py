"""Fitting, validating and explaining predictive models on Spark.

Every operator takes DataFrames and returns DataFrames; fitted state that
reaches the driver is model-sized (vocabularies, p x p moments, trees, a
bounded background set), never the data.
"""

import sys as _sys


def _ship_by_value() -> None:
    """Pickle this package's functions by value into Python tasks, so
    executors need numpy/pandas/pyarrow but not this package installed."""
    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(_sys.modules[__name__])
    except (ImportError, AttributeError, ValueError):
        pass


_ship_by_value()
