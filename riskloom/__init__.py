"""riskloom: credit-default modelling as distributed Spark operators.

Cleaning, profiling, association statistics, feature engineering, exact
stratified splits, resampling, dimension reduction, feature selection,
classifier training and tuning, evaluation and batch or streaming scoring,
all expressed as DataFrame operators and Spark ML stages.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value when they run inside tasks.

    Arrow-batched steps (neighbour blocks, pair counts) then work on
    executors that do not have the package installed.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
