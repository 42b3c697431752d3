"""Date and season expressions. Timestamps are UTC ``timestamp_ntz`` and ignore the session zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat,
    convert_timezone,
    format_string,
    lit,
    make_dt_interval,
    regexp_extract,
    right,
    when,
)

from courtline.days import SEASON_START_MONTH
from courtline.functions import ColumnOrName, as_column

MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]
SCHEDULE_DATE_PATTERN = rf"^[A-Za-z]{{3}}, ({'|'.join(MONTHS)}) (\d{{1,2}})\z"
ISO_DATE_PATTERN = r"^\d{4}-\d\d-\d\d\z"
ISO_TIMESTAMP_PATTERN = r"^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)Z\z"


def season_of(day: ColumnOrName) -> Column:
    """Return the start year of the season containing ``day``."""
    return F.year(day) - (F.month(day) < SEASON_START_MONTH).cast("int")


def season_label(start_year: ColumnOrName, short: bool = False) -> Column:
    """Format a season start year such as 2024 as ``2024-2025``, or ``2024-25`` if ``short``."""
    start_year = as_column(start_year)
    end = (start_year + 1).cast("string")
    return concat(
        start_year.cast("string"), lit("-"), right(end, lit(2)) if short else end
    )


def local_day(timestamp: ColumnOrName, zone: str = "UTC") -> Column:
    """Convert a UTC timestamp to the local date in ``zone``."""
    if zone != "UTC":
        timestamp = convert_timezone(lit("UTC"), lit(zone), timestamp)
    return as_column(timestamp).cast("date")


def at_hour(day: ColumnOrName, hour: Column) -> Column:
    """Return the timestamp ``hour`` hours after the start of ``day``."""
    return as_column(day).cast("timestamp_ntz") + make_dt_interval(hours=hour)


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour without ``date_trunc``, which uses the session time zone."""
    return at_hour(local_day(timestamp), F.hour(timestamp))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a date such as ``2026-02-18``; return null for any other format."""
    text = as_column(text)
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp such as ``2026-02-19T00:00:00Z``; return null for any other format."""
    return regexp_extract(text, ISO_TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def parse_schedule_date(text: ColumnOrName, season_start_year: ColumnOrName) -> Column:
    """Parse a date such as ``Tue, Oct 21`` within the given season; return null if invalid."""
    month = array_position(lit(MONTHS), regexp_extract(text, SCHEDULE_DATE_PATTERN, 1))
    day = regexp_extract(text, SCHEDULE_DATE_PATTERN, 2)
    year = as_column(season_start_year) + (month < SEASON_START_MONTH).cast("int")
    return format_string("%d-%d-%s", year, month, day).try_cast("date")
