"""Readers for clinic source data: landed Parquet tables, text dumps and live databases."""
