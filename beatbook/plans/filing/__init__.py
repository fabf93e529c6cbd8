"""Analyse how late and revised reports change historical counts, and estimate pending filings."""
