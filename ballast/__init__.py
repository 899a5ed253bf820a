"""Financial resilience analytics for nonprofit tax returns, on Apache Spark."""

__version__ = "0.1.0"
