"""Text corpus preparation for language-model training: scoring, filtering, deduplication, mixing and packing.

Documents are rows with an integer ``doc_id`` and a ``text``. Nothing else in parlane depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need numpy and pyarrow but don't need parlane installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
