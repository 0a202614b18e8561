"""silverline: raw-to-clean restaurant and CRM data pipelines on Apache Spark.

The library turns raw operational exports into tables a team can trust:

* ``sources`` reads raw tables and landed JSON export files, validates them,
  infers and stores their schemas, and writes partitioned outputs.
* ``functions`` holds column expressions: label normalisation, quality flags,
  row fingerprints and rate extraction from JSON payloads.
* ``operators`` holds generic DataFrame operators: newest-version
  deduplication, child-total reconciliation, snapshot diffs and histories,
  connected components, basket pairs and keyed merges.
* ``plans`` binds the operators to the order, lead and rate data.
* ``streaming`` keeps the same results current with Structured Streaming.
* ``jobs`` gives every plan an entry point of the form ``job(spark, root)``
  that reads the raw tables stored under ``root``.
"""

__version__ = "0.1.0"
