"""Breakdowns of the incident history by time, type, district and location category."""
