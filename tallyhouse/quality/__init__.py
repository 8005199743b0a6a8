"""Data quality tests, audits, profiling and suggested fixes."""
