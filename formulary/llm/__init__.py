"""Operators that prepare a text corpus for training language models.

Operators take and return DataFrames. Each reads only its documented columns, so inputs may contain
extra columns. Most eagerly run several Spark jobs and materialize their result under
``spark.checkpoint.dir``.
"""
