"""Expose every job and report as a function ``(spark, data_dir) -> DataFrame``.

``data_dir`` contains the tables defined in `formulary.sources.tables`. Jobs that write output use a new
directory under ``spark.checkpoint.dir`` and return the written data; call `formulary.plans` or
`formulary.streaming` directly to choose the paths. The ``sql`` directory contains DuckDB reference
implementations of most queries, which the tests compare results against.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from formulary.queries import changes, cleaning, crawl, ingredients

Query = Callable[[SparkSession, str], DataFrame]
