"""Prepare a text corpus for language-model training: filter, deduplicate, mix and encode it.

The operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. All other columns are
ignored, regardless of name. Nothing else in pipewell depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need pipewell installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
