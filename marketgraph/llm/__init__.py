"""Operators that prepare a text corpus for training language models.

Each module at this level is one operator, from DataFrames to DataFrames, and ``jobs`` applies them
to stored tables. ``kernels`` holds the NumPy routines that their tasks run on batches of rows.
Nothing else in the library depends on this package.
"""
