"""Analytics for per-minute stock bars on Apache Spark."""

__version__ = "0.1.0"
