"""Structured Streaming jobs.

Each job has a ``start`` function that accepts any streaming DataFrame with the expected schema and a ``read`` function
that returns its current output. A stopped or failed job resumes from its checkpoint in the lake.
"""
