"""Default reporting period for plans.

Plans never read the system clock, so reruns are deterministic.
"""

from datetime import date

QUARTER_START = date(2025, 1, 1)
LAST_MONTH_START = date(2025, 3, 1)
AS_OF = date(2025, 4, 1)
ALL_DAYS = "all_available"
