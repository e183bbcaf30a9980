"""Structured Streaming jobs that update tables incrementally as attempts arrive.

Attempts can arrive weeks late and must still be counted, so no job sets a watermark. Counts are kept in Spark's state
store. Records that later batches must join against, such as earlier bursts or messages, are kept in each job's tables.
"""
