"""Parquet table storage, upserts by key, and scratch space in the cluster's shared directory."""
