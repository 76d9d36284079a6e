"""Daily snapshot analytics for video channels, on Apache Spark.

Raw API responses are extracted into dated bundles and loaded into a four-table warehouse, which feeds
published marts, dashboard queries, audits and models.
"""

__version__ = "0.1.0"
