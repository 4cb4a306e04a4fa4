"""Iterative graph algorithms built on joins and aggregations. Each iteration is checkpointed to shared storage."""
