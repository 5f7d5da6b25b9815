"""Batch jobs that move data through the lake. Each is safe to rerun after a failure."""
