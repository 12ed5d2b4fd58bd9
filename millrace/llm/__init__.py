"""Operators that turn a web crawl into training data for language models.

Each module implements one operator, and ``jobs`` applies them to source tables. Nothing else in the library depends
on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need dependencies such as numpy but not the library itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
