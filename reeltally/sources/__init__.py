"""Storage layer for reading and writing tables.

Paths can be on any file system that Spark supports. Each store supports only one writer at a time.
"""
