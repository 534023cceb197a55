"""Batch and stream processing of e-commerce users, transactions and clicks on Apache Spark."""

__version__ = "0.1.0"
