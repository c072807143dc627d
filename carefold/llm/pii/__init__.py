"""PII detection and redaction using fixed rules and a gradient-boosted classifier over candidate spans."""
