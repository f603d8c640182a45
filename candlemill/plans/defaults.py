"""Default arguments for the predefined queries."""

from datetime import date, datetime

# Snapshot date of the stored tables, and the timestamp of the first subsequent load.
TODAY = date(2025, 6, 30)
LOAD_TIME = datetime(2025, 7, 1, 7)

# Time at which the lookback window is fetched from a provider.
FETCH_TIME = datetime(2025, 7, 8, 7)

PREFERRED_CODE = "0004200.KS"
MAIN_INDEX = "IXMAIN"

# Start date of the return series used to compare instruments.
SERIES_START = date(2025, 1, 1)

# Models are trained on bars before this date and score the remaining bars.
TRAINING_CUTOFF = date(2025, 4, 1)
