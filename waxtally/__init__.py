"""Sales-trend analytics for a music marketplace, on Apache Spark."""

__version__ = "0.2.0"
