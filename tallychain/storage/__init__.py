"""Output storage: run folders, batch-updated tables and scratch space.

This package never overwrites or deletes a caller's files. Output is written to a new folder and
published in a small final commit step, so a job can be safely interrupted and restarted at any time.
"""
