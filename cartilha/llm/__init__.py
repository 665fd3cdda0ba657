"""Operators that prepare documents, conversations and embeddings for training language models.

Nothing else in the library depends on this package. ``queries`` applies each operator to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's functions by value with each task, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
