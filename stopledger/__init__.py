"""stopledger: a Spark-native ledger and analytics engine for traffic stops logged at check posts.

The library ingests raw workbook lines, types and cleans them, keeps a stop ledger in Parquet,
and computes the dashboard's headline numbers, eighteen fixed reports, vehicle histories and
alerts, and most-frequent-value predictions for new stops.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so Catalyst prunes
columns, pushes filters into the Parquet scan and plans partial aggregation before shuffles.
"""

__version__ = "0.1.0"
