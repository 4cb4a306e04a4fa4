"""Batch jobs that connect operators to storage. Every job is safe to rerun after an interruption at any point."""
