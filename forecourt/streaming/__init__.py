"""Structured Streaming jobs that update tables incrementally as files arrive.

Data can arrive months late and must still be processed, so no job sets a watermark. Small state is
kept in Spark's state store. State that grows with the history is kept in month-partitioned tables,
and each micro-batch reads only the partitions that it affects.
"""
