"""Batch jobs that move data between zones. All are safe to rerun after a failure."""
