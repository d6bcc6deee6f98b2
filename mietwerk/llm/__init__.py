"""Operators that prepare text, vectors and web archives for model training.

Nothing else in the library imports this package.  Each module holds one
operator that takes and returns DataFrames; :mod:`mietwerk.llm.queries`
applies them to whole tables.
"""
