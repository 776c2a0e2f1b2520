"""Model input preparation, cross-validated classifiers and parameter search on Spark ML.

Some steps run NumPy inside Spark tasks (neighbour distances, kernel features). Their
functions are sent to the Python workers by value, so executors need not have this package
installed; only NumPy, pandas and PyArrow.
"""

from pyspark import cloudpickle as _cloudpickle

import matchform as _package

_cloudpickle.register_pickle_by_value(_package)
