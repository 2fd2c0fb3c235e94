"""kestrel: analytics jobs for a shop's tables and event streams, written on PySpark.

Each job is a function from a SparkSession and a folder of Parquet tables to a
DataFrame.  The building blocks live in four subpackages:

* ``sources``   - table readers, declared schemas and file round trips
* ``functions`` - column expressions (time, money, text, JSON, URLs)
* ``operators`` - reusable DataFrame operators (first-arrival dedup, as-of and
  interval joins, sessionization, sketches, connected components, ...)
* ``plans``     - the batch jobs, one module per business area
* ``streaming`` - the Structured Streaming jobs
"""

__version__ = "0.1.0"
