"""Text corpus preprocessing for language model training.

Each module provides one DataFrame operator, and ``queries`` applies them to stored tables.
Documents are rows with ``doc_id`` and ``text`` columns. Operators select the columns they need
before adding their own, so extra input columns never cause name collisions. Empty input produces
an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
