"""Default date parameters for plans."""

from datetime import date

# The date of the latest batch run and the date of the raw data it processes.
RUN_DATE = date(2025, 11, 19)
RAW_DAY = date(2025, 11, 18)
PREVIOUS_RUN_DATE = date(2025, 11, 18)

# The initial load of incremental tables covers rows that landed before this date.
FIRST_LOAD_END = date(2025, 11, 1)

# Models are trained on events before these dates and evaluated on later events.
PURCHASE_CUTOFF = date(2025, 11, 5)
FORECAST_CUTOFF = date(2025, 11, 12)
