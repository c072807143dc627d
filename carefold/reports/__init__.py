"""Programme reports: retention, adherence, viral loads and patient summaries.

Rows are pre-aggregated to daily or monthly grain before any window partitioned by patient or site.
Window partition size is therefore bounded by the date range, not by the row count per key.
"""
