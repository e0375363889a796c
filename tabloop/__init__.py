"""Spark jobs for tabular machine learning data pipelines.

The jobs cover the full cycle: prepare a labelled table, train tree models, score and capture
requests, monitor the captured batches for drift, pseudo-label them and retrain.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few NumPy helpers that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
