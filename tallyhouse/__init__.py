"""Wholesale sales analytics on Spark: builds a tested warehouse and reports from raw data."""

__version__ = "0.1.0"
