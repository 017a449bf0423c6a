"""Operators that prepare a text corpus for training language models.

Each operator takes DataFrames and selects only the columns it needs, so extra input columns never collide with its own.
Tables that truncate lineage are written to ``spark.checkpoint.dir``. ``queries`` applies the operators to a directory
of corpus tables. Nothing else in the library depends on this package.
"""
