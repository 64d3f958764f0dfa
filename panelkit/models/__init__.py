"""Model training, persistence and inference.

Linear models and bagged trees come from MLlib. Algorithms it lacks (boosting with patience-based early stopping,
isolation forests, Shapley values, neural regressors) run in NumPy on Arrow batches, with Spark distributing the work
and aggregating the results.
"""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy routines that tasks call by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
