"""tallyho: Spark-native analytics for a sales warehouse, a staff register,
a retail invoice feed and a patient cohort.

Sub-packages:

* ``sources``   -- declared table schemas, readers and extract writers
* ``functions`` -- reusable Column expressions and distributed ranking helpers
* ``operators`` -- DataFrame -> DataFrame building blocks per business domain
* ``plans``     -- the named queries: each takes ``(spark, root)`` and returns a DataFrame
* ``streaming`` -- Structured Streaming versions of the incremental feeds
"""

__version__ = "0.1.0"
