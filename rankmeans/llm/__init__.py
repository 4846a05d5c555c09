"""Operators that prepare a text corpus for language model training: filtering, deduplication, mixing and encoding.

Unless documented otherwise, each operator reads ``doc_id`` and ``text``, preserves all input rows and other columns,
and adds its results as columns, overwriting any input columns with the same names.
"""
