"""Warehouse models defined as DataFrame transformations: silver tables, dimensions, the fact table and marts."""
