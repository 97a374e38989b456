"""Structured Streaming jobs that process deliveries from an inbox.

Each job stores its checkpoints and tables under one directory and resumes from there. Its final
result is independent of micro-batch boundaries and restarts.
"""
