"""Batch and streaming analytics over incident records, built on PySpark."""
