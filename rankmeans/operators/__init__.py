"""DataFrame-level operators.

A *point* is a row with a ``features`` column: an array of finite doubles with the same length in every row. The helpers
in :mod:`rankmeans.operators.points` build points from typed tables.
"""
