"""Readers and writers: table folders, CSV text, partitioned Parquet and completion state."""
