"""Preparation of language-model training data: filtering, deduplication, formatting and packing.

Functions of this package that run in Python workers are sent there by value,
so executors need not have it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
