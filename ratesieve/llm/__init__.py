"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, both of which
may contain duplicates and nulls. Other columns pass through unchanged, unless an output column of
the same name overwrites them. The exceptions are ``simhash_components``, ``find_collocations`` and
``LinkCounts``, which return narrow tables with their own schemas. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
