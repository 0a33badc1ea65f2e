"""Default job parameters. Values are fixed rather than based on the current time, so runs are reproducible."""

from datetime import date, datetime

BILLING_YEAR = 2026
BILLED_MONTH = 6
OPEN_MONTH = 7
BILLABLE_HOURS = 5000

AS_OF = date(2026, 6, 30)
TRAINING_CUTOFF = date(2026, 6, 1)
RUN_TIME = datetime(2026, 8, 5)
