"""Load, clean and analyse daily patient diagnosis records with PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so the few functions that run in tasks are shipped with the job.
# Executors then only need numpy, pandas and pyarrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
