"""Models trained on the history: flag prediction, next-year forecasts and location clustering."""
