"""tidelake: batch and streaming data jobs on Spark's DataFrame, SQL and Structured Streaming APIs.

Subpackages:

* ``sources``   -- reading the raw tables, declared schemas, file listings and sinks.
* ``functions`` -- column-expression builders (parsing, exact money rounding, text tokens, JSON).
* ``operators`` -- reusable DataFrame -> DataFrame operators (distributed ranking, skew-safe
  running sums, keyed first-write-wins inserts, profiling, reconciliation).
* ``plans``     -- the batch jobs of each domain (orders, retail, sensors, products, telemetry,
  wind files, retrieval, regression), each a function of a session and a table folder.
* ``streaming`` -- the Structured Streaming jobs (incremental cleaning, telemetry ingest,
  change-feed consumers, file arrivals, incremental search index).
"""

__version__ = "0.1.0"
