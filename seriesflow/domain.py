"""Domain constants: headline series, policy targets and date defaults."""

from datetime import date

# Ids of the four headline series in the statistics API.
PRICE_INDEX = "CPIAUCSL"
POLICY_RATE = "FEDFUNDS"
UNEMPLOYMENT = "UNRATE"
RECESSION_FLAG = "USREC"

# Wide-table column name for each headline series.
SERIES_COLUMN_NAMES = {
    PRICE_INDEX: "cpi_index",
    POLICY_RATE: "fed_funds_rate",
    UNEMPLOYMENT: "unemployment",
    RECESSION_FLAG: "is_recession",
}

# Indicator view columns plotted on the dashboard.
MEASURES = ["fed_funds_rate", "cpi_yoy", "unemployment"]

# Policy targets, in percent.
INFLATION_TARGET = 2.0
UNEMPLOYMENT_TARGET = 4.0

# Request start date for a series with no stored data.
HISTORY_START = date(1950, 1, 1)

# Lag, in wide-table rows, used to compute year-over-year inflation.
ROWS_PER_YEAR = 12

# Default start year and first decade marker for the dashboard's year selector.
DEFAULT_YEAR_FROM = 1970
FIRST_DECADE_MARKER_YEAR = 1954
