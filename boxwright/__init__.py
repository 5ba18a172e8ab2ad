"""Spark jobs that curate, store, export, score and evaluate object-detection datasets."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so the few helpers that run on executors are serialized with each
# task. Executors then need NumPy and PyArrow, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
