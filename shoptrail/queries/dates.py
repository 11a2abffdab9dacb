"""Default reporting dates for the queries."""

from datetime import date

SNAPSHOT_DATE = date(2024, 2, 1)

# Start of the month before the snapshot. Models train on earlier data and are tested on this month.
LAST_MONTH_START = date(2024, 1, 1)

FORECAST_START = date(2024, 1, 18)

MONTHLY_SNAPSHOT_DATES = (
    date(2023, 9, 1),
    date(2023, 10, 1),
    date(2023, 11, 1),
    date(2023, 12, 1),
    date(2024, 1, 1),
    date(2024, 2, 1),
)

# Split incremental and streaming input into three batches: history, most of the last month, its final day.
DELIVERY_CUTOFFS = (date(2024, 1, 1), date(2024, 1, 31))
