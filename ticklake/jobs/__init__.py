"""Batch jobs. Each takes its input and output locations, and logs and returns its counts."""
