"""Default date parameters for queries.

The dates are pinned so that query results are reproducible. Scheduled jobs derive their dates from the
current time instead.
"""

from datetime import date, datetime

DASHBOARD_DAY = date(2025, 12, 28)
REPORT_DAY = date(2025, 12, 27)
PUBLISHED_DAYS = (date(2025, 12, 25), REPORT_DAY)
LISTED_DAYS = (date(2025, 12, 26), date(2025, 12, 31))
RANGE_START = date(2025, 11, 5)
LAST_WEEK_START = date(2025, 12, 22)
LAST_FORTNIGHT_START = date(2025, 12, 15)
ALERT_TIME = datetime(2025, 12, 28, 20)
SCHEDULE_START = datetime(2025, 12, 29)
SCHEDULE_STOPS = (datetime(2025, 12, 31), datetime(2026, 1, 2, 9))
