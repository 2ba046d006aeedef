"""Column names shared across jobs."""

ROUTE_COLUMNS = ("source", "destination")
KEY_COLUMNS = ("airline", *ROUTE_COLUMNS)
DEPARTURE_COLUMN = "departure_date_and_time"
TIME_COLUMNS = (DEPARTURE_COLUMN, "arrival_date_and_time")
FARE_COLUMNS = ("base_fare", "tax_and_surcharge", "total_fare")

# Columns required to validate a staging table.
REQUIRED_COLUMNS = (*KEY_COLUMNS, *FARE_COLUMNS)
# Business key of a sellable flight.
FLIGHT_KEY = (*KEY_COLUMNS, DEPARTURE_COLUMN, "cabin")
# Key used to detect potential duplicates.
DUPLICATE_KEY = (*KEY_COLUMNS, "base_fare", "total_fare")
# Business columns, excluding load metadata such as the load time and load ID.
CONTENT_COLUMNS = (*KEY_COLUMNS, *TIME_COLUMNS, "cabin", *FARE_COLUMNS)

# Placeholder for a missing airline, airport or season.
UNKNOWN = "Unknown"
