"""Parameters a job uses when it is started with only a source folder.

A scheduled run passes its own run date or period; these values give every
job a meaningful default over the rental chain's two years of activity.
"""

import datetime as dt

# Run date of a daily build or ingestion.
RUN_DATE = dt.date(2024, 5, 24)

# A reporting period of rental days: one calendar month.
PERIOD_FIRST = dt.date(2024, 6, 1)
PERIOD_LAST = dt.date(2024, 6, 30)

# Range of run dates for a warehouse backfill.
BACKFILL_FIRST = dt.date(2024, 5, 20)
BACKFILL_LAST = dt.date(2024, 5, 26)

# Point in time for open-rental and overdue reports.
AS_OF = dt.datetime(2025, 6, 30, 12, 0, 0)

# Run date up to which the customer lake is read "as of".
LAKE_AS_OF = dt.date(2025, 6, 30)

# Arrival day of late payments whose rental days are restated.
ARRIVAL_DAY = dt.date(2025, 3, 10)

# Words of an example catalogue search.
SEARCH_WORDS = ("Shark", "story")

# Days of lookback for late rows in incremental loads.
LOOKBACK_DAYS = 1

# Online rentals before this moment are learned from; the month after it tests recommendations.
ONLINE_SPLIT = dt.datetime(2025, 12, 1)

# Moment at which online customers are scored for leaving; the 90 days after it test the scores.
CHURN_CUTOFF = dt.datetime(2025, 10, 1)
