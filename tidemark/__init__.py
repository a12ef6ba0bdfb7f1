"""tidemark: PySpark jobs for data that lands by the day or the hour.

The library folds daily box-office feeds into a keyed movie dimension (with
backups and growth checks), ingests stored service responses into partitioned
Parquet, types and counts hourly CSV rows per Seoul hour, and runs the same
work incrementally with Structured Streaming.  Everything is expressed with the
DataFrame API so that Catalyst plans it and the work scales out with the data.
"""

__version__ = "0.1.0"
