"""Functions from DataFrames to DataFrames. None writes anything but scratch data.

Operators that work on whole groups first look for oversized ones, which runs a small job when
they are called. :mod:`ratesieve.operators.skew` explains how.
"""
