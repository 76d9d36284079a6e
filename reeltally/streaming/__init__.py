"""Structured Streaming jobs that incrementally update tables as bundle files and responses arrive.

Late data must never be dropped, and bundles can arrive a month late. Without a watermark, Spark's state store
would grow unbounded. These jobs keep their state in tables partitioned by day instead: a micro-batch reads and
rewrites only the affected partitions, and the checkpoint stores only source offsets.
"""
