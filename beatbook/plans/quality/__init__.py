"""Data quality checks for issues in the incident history that distort the reports."""
