"""Text preprocessing for LLM training: filtering, deduplication, scoring, mixing and formatting."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only NumPy, PyArrow and xxhash installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
