"""A PySpark star-schema warehouse of developer pay, adjusted for cost of living."""

__version__ = "0.1.0"
