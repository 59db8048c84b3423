"""Operators that turn a raw text corpus into training data for language models.

They take DataFrames with ``doc_id`` and ``text`` and ignore all other columns, regardless of name. Nothing
else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
