"""Structured Streaming forms of the jobs.

Every job takes a streaming DataFrame (a file source over a landing folder,
Kafka, or any other source) and a checkpoint folder.  Progress lives in the
checkpoint, so a stopped job restarts where it left off; sinks are either
Spark's exactly-once file sink or ``foreachBatch`` writers that are safe to
replay, because a micro-batch can run again after a failure.
"""
