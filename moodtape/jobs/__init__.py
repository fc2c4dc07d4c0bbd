"""Batch jobs that take directory paths as arguments, write tables, and are safe to rerun."""
