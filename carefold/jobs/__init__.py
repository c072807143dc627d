"""Jobs that ingest clinic data and keep the index up to date."""
