"""Readers and writers for raw text, day-partitioned tables, published results and intermediate data."""
