"""Operators that turn a raw text corpus into training data for language models.

Each operator takes DataFrames and returns one; :mod:`courselake.llm.queries` applies them to the
tables in a directory. Documents have an integer ``doc_id`` column and a ``text`` column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
