"""brewlake: a Spark-native warehouse for coffee-chain customer events.

The package turns raw customer events into bronze, silver and gold tables:
it reads catalog tables, JDBC databases, JSON Lines and delimited files;
shapes and validates rows against declared schemas; filters events and
enriches them with customer details; and publishes tables with explicit
save modes. Every operator is a plain function over DataFrames built from
Spark's public DataFrame, SQL and catalog APIs, so the same code runs on a
laptop and on a cluster.

Layout:

- ``sources``: readers for tables, JSON feeds, delimited files and JDBC.
- ``operators``: DataFrame-to-DataFrame building blocks (filters, joins,
  quality rules, ids, aggregates, sessions, sketches, models).
- ``functions``: column-level helpers (email keys, skew handling).
- ``plans``: the named warehouse queries and batch jobs over a data folder.
- ``streaming``: Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
