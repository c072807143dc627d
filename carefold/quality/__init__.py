"""Data quality checks for the clinics' databases and drift detection for the index."""
