"""Preparation of language-model training data: one module per operator.

Each operator takes DataFrames and returns DataFrames; ``jobs`` applies them to
the stored tables.  Nothing outside this package imports it.
"""
