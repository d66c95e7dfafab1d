"""Class balancing, nearest-neighbour search and classifiers.

Spark handles splitting, scaling, sampling, grouping, voting and storage. Per-symbol numerical work
runs in NumPy inside a task, because MLlib fits only one model per job and lacks k-nearest
neighbours, AdaBoost and multi-class gradient boosting.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
