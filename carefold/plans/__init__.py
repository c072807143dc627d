"""Lazy query plans for the datasets that make up the index, each covering all sites."""
