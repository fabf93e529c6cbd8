"""Corpus preparation for language model training: scanning, filtering, deduplication and mixing.

Every operator takes documents with ``doc_id`` and ``text`` columns. Other columns are read only
when explicitly requested, so they can have any name. Null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
