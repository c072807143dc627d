"""Carefold consolidates records from multiple HIV clinics into one patient index using Spark."""

__version__ = "0.3.0"
