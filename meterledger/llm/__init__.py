"""Operators that turn a corpus of documents into training data for language models.

Each operator takes a DataFrame with the columns ``doc_id`` and ``text``. Other columns are
ignored, regardless of their names. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
