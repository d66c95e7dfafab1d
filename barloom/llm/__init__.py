"""Prepare text corpora for language model training.

Spark handles scans, joins and aggregations. Per-document processing (hashing, compression, model
inference) runs on Arrow batches within a task, using NumPy or a native library. Models are small,
bounded in size and serialised with the tasks. Nothing else in barloom depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the numeric libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
