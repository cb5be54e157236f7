"""Column names and types for quote records.

A *series* is the history of one currency at one source. It should hold one quote per day.
"""

DATE = "rate_date"
CENTRAL = "central_rate"
RATES = ("buying_rate", CENTRAL, "selling_rate")

SERIES = ("source_id", "currency")
SERIES_YEAR = (*SERIES, "rate_year")
SERIES_MONTH = (*SERIES_YEAR, "rate_month")
QUOTE_KEY = (*SERIES, DATE)

RATE_TYPE = "decimal(18,4)"
AVERAGE_TYPE = "decimal(20,6)"
FENCE_TYPE = "decimal(24,8)"

QUOTE_TYPES = {
    "rate_date": "date",
    "currency": "string",
    "rate_year": "smallint",
    "rate_month": "string",
    "buying_rate": RATE_TYPE,
    "central_rate": RATE_TYPE,
    "selling_rate": RATE_TYPE,
}
QUOTE_COLUMNS = tuple(QUOTE_TYPES)

TEXT_COLUMNS = ("currency", "rate_month")
MAX_TEXT_LENGTH = 50
