"""kestrel: Spark DataFrame jobs for price histories, hashtag posts and keyed cell tables.

Subpackages:

* ``functions`` -- column expressions (parsing, normalising, key building).
* ``sources``   -- readers and writers for raw lines, posts, search responses and cell tables.
* ``operators`` -- DataFrame -> DataFrame building blocks (volatility, ranking, terms,
  cells, series, forecasts).
* ``plans``     -- end-to-end jobs over a folder of Parquet tables, one function per job.
* ``streaming`` -- incremental jobs on Structured Streaming.
"""

__version__ = "0.1.0"
