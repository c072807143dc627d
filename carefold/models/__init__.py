"""Risk scores, forecasts and patient segmentation for care planning."""
