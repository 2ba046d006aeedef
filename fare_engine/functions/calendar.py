"""Column expressions for travel seasons, late-arriving records and audit timestamps."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    dayofmonth,
    lit,
    to_date,
    trunc,
    when,
)

from fare_engine.columns import UNKNOWN

# Peak travel seasons with inclusive (month, day) bounds. A season may span the year boundary.
PEAK_SEASONS = (
    ("Eid_ul_Fitr", (4, 1), (4, 30)),
    ("Eid_ul_Adha_Summer", (6, 1), (7, 31)),
    ("Winter_Holiday", (12, 15), (1, 15)),
)
REGULAR_SEASON = "Regular"
# Non-peak season labels. 'Off-Peak' is a legacy label that appears only in older fact rows.
NON_PEAK_SEASONS = (REGULAR_SEASON, UNKNOWN, "Off-Peak")


def season_of(moment: Column) -> Column:
    """Return the travel season for a date or timestamp, ignoring the year. Null maps to 'Unknown'."""
    mmdd = F.month(moment) * 100 + dayofmonth(moment)
    season = when(moment.isNull(), UNKNOWN)
    for name, *bounds in PEAK_SEASONS:
        start, end = (month * 100 + day_of_month for month, day_of_month in bounds)
        season = season.when(
            (
                mmdd.between(start, end)
                if start <= end
                else (mmdd >= start) | (mmdd <= end)
            ),
            name,
        )
    return season.otherwise(REGULAR_SEASON)


def is_peak(season: Column, non_peak: Sequence[str] = NON_PEAK_SEASONS) -> Column:
    """Return whether the season is not in ``non_peak``, or null for null input."""
    return ~season.isin(*non_peak)


def truncate_to_month(moment: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(moment), "month")


def days_late() -> Column:
    """Return the number of days from run_date to received_at. Either column may be a string."""
    return datediff(
        col("received_at").try_cast("date"), col("run_date").try_cast("date")
    )


def is_late() -> Column:
    """Return whether a feed record arrived after its run date. The result is never null."""
    return coalesce(days_late() > 0, lit(False))


def timestamp_literal(moment: datetime | None = None) -> Column:
    """Return ``moment`` (default: now in UTC) as a literal that is constant across rows, tables and task attempts."""
    moment = moment or datetime.now(UTC).replace(tzinfo=None)
    return lit(moment.isoformat()).cast("timestamp_ntz")
