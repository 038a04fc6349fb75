"""Predictive maintenance for engine fleets on Apache Spark.

Each engine (``unit``) produces one reading per flight ``cycle``. Its remaining useful life (RUL) is the
number of cycles left before it fails. The package labels engine histories with RUL, trains models on those
labels, scores readings in batch or streaming mode, and evaluates the predictions.
"""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy helpers that run in tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
