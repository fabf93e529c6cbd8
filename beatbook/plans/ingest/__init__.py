"""CSV ingestion jobs: load, validate, merge and publish."""
