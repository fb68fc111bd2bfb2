"""tidewater: raw-layer file ingestion on stock Apache Spark.

Landed delimited files and workbooks are discovered, decoded, cleansed,
deduplicated, profiled, checked against contracts and appended to
date-partitioned Parquet tables, with audit, throughput and cost ledgers and
monitoring reports computed as Spark jobs over those ledgers.

Subpackages:

* ``sources``   - file listings, readers for each file kind, encoding and
  dialect detection.
* ``functions`` - column expressions (text cleaning, amount and period
  parsing, name rules, registry type names).
* ``operators`` - DataFrame -> DataFrame transforms: cleansing, dedup,
  profiling, contracts, sinks, ledgers, cost and monitoring.
* ``plans``     - end-to-end jobs that wire operators over a folder of tables.
* ``streaming`` - incremental ingestion with Structured Streaming.
"""

__version__ = "0.1.0"
