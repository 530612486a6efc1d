"""tixlake: a Spark-native lakehouse for ticket-sales analytics.

Raw delimited files land in a raw zone, are parsed into typed Snappy Parquet in a
trusted zone, are exposed through the Spark catalog, and feed denormalized sales
marts and reports. Every job is a DataFrame plan; nothing runs at import time and
the caller always supplies the ``SparkSession`` and the paths.

* :mod:`tixlake.schemas` - raw table specs (positional schemas, separators);
* :mod:`tixlake.functions` - column rules (exact money, strict time parsing, names);
* :mod:`tixlake.sources` - reading and writing tables, the catalog, schema contracts;
* :mod:`tixlake.operators` - joins, merges, sketches, ranking, graph algorithms;
* :mod:`tixlake.plans` - the jobs: ingest, marts, reports, quality, refresh, models;
* :mod:`tixlake.streaming` - Structured Streaming jobs with exactly-once sinks.
"""

__all__ = ["functions", "operators", "plans", "schemas", "sources", "streaming"]
