"""Structured Streaming jobs that consume the topics.

Incidents can arrive years late and must still be counted, so no job uses a watermark, and results
do not depend on message order or micro-batch boundaries.
"""
