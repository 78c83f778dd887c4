"""tidelake: typed ingestion and epidemic reporting for daily case-count feeds, on Spark.

Raw feeds arrive as lines of delivered CSV and JSON files. The library applies each
dataset's stored schema, quarantines malformed records with their text, publishes clean
and rejected rows as Parquet zones and catalog tables, and builds the daily, weekly and
reconciliation reports over them with Spark DataFrame operations.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
