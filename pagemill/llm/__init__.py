"""Operators that prepare text for training language models.

The rest of pagemill does not depend on this package. Operators take the names of their input
columns. Those named `with_*` preserve all rows and columns, overwriting the output column if it
exists. The others select only the columns they need, so extra input columns never cause name collisions.
"""
