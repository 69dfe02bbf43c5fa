"""Prepare text, embeddings and conversations as training data for language models.

Operators read only the columns they require, so extra input columns never collide with internal
ones. No other part of the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
