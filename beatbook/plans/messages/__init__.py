"""Batch jobs that clean, audit and replay the message log."""
