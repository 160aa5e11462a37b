"""tablecare: storage analytics and table maintenance on Spark.

Two layers share one set of schemas:

* analytics over catalog snapshots of a database fleet (file space, index
  fragmentation, maintenance plans, the maintenance log), written as
  DataFrame functions that run over a whole fleet's metadata in one query;
* maintenance of Parquet tables: measure how far a table has drifted from its
  sort order, plan the repair worst-first, rewrite tables or partitions,
  keep an audit log and refresh column statistics.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
