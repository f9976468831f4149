"""Spark-native operators and jobs for trade, market-data and compliance tables.

Subpackages:

- ``functions``: column expressions (date cascades, strict number parsing, hashing, zones).
- ``operators``: DataFrame -> DataFrame building blocks (risk, bars, ticks, orders, ranking).
- ``sources``: readers and writers (files, catalog tables, JDBC, topics, landed payloads).
- ``plans``: the jobs a data team runs, each taking a Spark session and a data folder.
- ``streaming``: Structured Streaming forms of the feed and topic jobs.
"""

__version__ = "0.1.0"
