"""Batch jobs that compose operators and handle their I/O."""
