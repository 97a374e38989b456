"""Batch jobs that read from the given paths, write their output and are safe to rerun."""
