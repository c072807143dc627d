"""Default dates and databases for the built-in queries."""

from datetime import date, datetime

CUT_OFF = date(2022, 4, 1)
"""Reporting date. Events count up to and including 00:00 on this date."""

RUN_TIME = datetime(2022, 4, 1, 6)
"""Fixed timestamp for dry-run audit rows, so that results are reproducible."""

FIRST_MONTH = date(2019, 1, 1)
"""First month of the monthly reports."""

LAST_OBSERVED_DAY = date(2022, 6, 30)
"""Last day on which care was recorded; later dates are data entry errors."""

CHANGES_SINCE = datetime(2019, 10, 1)
"""Records entered at or after this time may be missing from the legacy index."""

TRAINING_END = date(2021, 10, 1)
"""Risk models train on events before this date and score subsequent events."""

HOSPITALS = ("hospital_quelvora", "dolmarife_adultos", "dolmarife_infantil")
"""Databases whose patients are returned by a site lookup."""

LATE_BACKUP_DATABASES = ("tazimbra", "dolmarife_adultos", "fulmezia", "zundalira")
"""Databases included in a refresh of selected sites."""

ROLLBACK_DATABASES = ("tazimbra", "dolmarife_adultos")
"""Databases whose load is reverted in a rollback dry run."""

REPORT_DATES = (date(2021, 9, 15), date(2022, 12, 15))
"""As-of dates for the published report snapshots."""

DRY_RUN_SECRET = "release-2022"
"""Pseudonymization key for research release dry runs. It is public, so a real release must supply its own key."""
