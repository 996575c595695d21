"""Operators for preparing language-model training data: filtering, deduplication, mixing, packing."""

import sys

from pyspark import cloudpickle

# Functions of this subpackage travel to the executors whole, so that these need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
