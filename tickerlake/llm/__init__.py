"""Operators for preparing language-model training data with Spark.

Sharding, web archives, quality rules, personal data, near duplicates,
tokenisation, source mixing, toxicity, repeated lines, embedding duplicates,
importance resampling, hard negatives and binary token shards. Each module
documents its method and its results for odd input.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with them, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
