"""Output sinks: the Parquet index with its audit trail, text exports and databases."""
