"""Operators that prepare large text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame,
with its limits and its treatment of nulls, empty texts and repeated rows in
its docstring.  ``queries`` runs them over a folder of stored tables.
"""
