"""Preparing language-model training data: quality, extraction, deduplication, mixing and packing."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors inside the task, so that they
# run there without an installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
