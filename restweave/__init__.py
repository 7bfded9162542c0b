"""restweave: REST ingestion and JSON shaping on Spark.

Two layers:

* a *fetch* layer (``restweave.sources``) that sends HTTP requests from Spark
  tasks -- paginated, per key, with authentication, retries and throttling --
  and returns one row per attempt, and reads the landing tables such fetches
  produce;
* a *shape* layer (``restweave.functions`` and ``restweave.operators``) that
  turns any JSON text column into records, flattened dotted keys, fields bound
  to a declared schema and typed values, using built-in Spark expressions only.

``restweave.plans`` holds the jobs a data team runs over landed responses and
task logs; ``restweave.streaming`` holds their continuous counterparts.
"""

__version__ = "0.1.0"
