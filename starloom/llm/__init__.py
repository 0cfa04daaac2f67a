"""Operators that prepare text corpora for training language models.

Each operator takes a DataFrame of documents with ``doc_id`` and ``text``. Unless documented
otherwise, it preserves all input rows (including duplicates) and columns, treats null text as
empty, and overwrites any input column that has the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
