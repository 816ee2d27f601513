"""Batch jobs and named queries composed from operators and sources."""
