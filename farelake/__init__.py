"""Bronze, silver and gold analytics for bus-ticket purchase logs, built on PySpark."""

__version__ = "0.1.0"
