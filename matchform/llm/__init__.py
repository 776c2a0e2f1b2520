"""Corpus preparation for language-model training: cleaning, deduplication, scans and tokenizing.

Every operator takes a DataFrame of documents (an id column and a text column) and returns a
DataFrame. Spark partitions and shuffles the work; NumPy runs inside tasks over Arrow batches.
Functions are sent to the Python workers by value, so executors need only NumPy, PyArrow,
``regex`` and ``xxhash``.
"""

from pyspark import cloudpickle as _cloudpickle

import matchform as _package

_cloudpickle.register_pickle_by_value(_package)
