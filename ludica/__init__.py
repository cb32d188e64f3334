"""ludica: Spark-native analytics and recommendations over game-store dumps.

The library turns three crawled dumps of a game store (catalogue, user
reviews, user libraries) into five typed tables, labels review sentiment
with a caller-supplied scorer, and answers ranking, profiling and
similarity questions for every key at once.

Layout:

* ``sources``    - readers and writers: raw dumps, JSON lines, Python-literal
  lines, staging CSV, JDBC, warehouse tables.
* ``functions``  - column expressions (year parsing, id parsing, vectors).
* ``operators``  - reusable DataFrame operators (first-row de-duplication,
  per-group top-k, statistics, key checks, blocked cosine top-k, sketches).
* ``plans``      - the pipelines and queries composed from the above.
* ``streaming``  - Structured Streaming ingestion jobs.
* ``jobs``       - one function ``(spark, root) -> DataFrame`` per query,
  reading the raw dumps under ``root``.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package travel to the Python workers by value, so the
# executors need not have the package installed or on their path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["jobs"]
