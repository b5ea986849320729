"""Date and time labels that are independent of the session time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    hour,
    lit,
    lower,
    lpad,
    minute,
    month,
    second,
    substr,
    weekday,
    year,
)

from tabulyst.functions.columns import ColumnOrName, col
from tabulyst.functions.numeric import integer_divide

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
# Seasons of three months each, starting with December.
SEASONS = ("Winter", "Spring", "Summer", "Autumn")


def day_name(date: ColumnOrName) -> Column:
    """Return the full English weekday name."""
    return get(lit(list(DAY_NAMES)), weekday(col(date)))


def month_name(date: ColumnOrName) -> Column:
    """Return the full English month name."""
    return get(lit(list(MONTH_NAMES)), month(col(date)) - 1)


def season(date: ColumnOrName) -> Column:
    """Return the Northern Hemisphere meteorological season (winter is December to February)."""
    return get(lit(list(SEASONS)), integer_divide(month(col(date)) % 12, 3).cast("int"))


def date_parts(date: ColumnOrName) -> dict[str, Column]:
    """Return weekday name, month name, year and season expressions for ``withColumns``."""
    return {
        "day_name": day_name(date),
        "month_name": month_name(date),
        "year": year(col(date)),
        "season": season(date),
    }


def day_label(date: ColumnOrName) -> Column:
    """A label such as ``tue-2013-01-01``."""
    return concat(
        lower(day_name(date).substr(1, 3)), lit("-"), col(date).cast("string")
    )


def parse_date_label(label: ColumnOrName) -> Column:
    """Parse the date from a :func:`day_label` string, or return null if it has no valid date."""
    return substr(col(label), lit(5)).try_cast("date")


def second_of_day(ts: ColumnOrName) -> Column:
    """Return the number of whole seconds since midnight."""
    return hour(col(ts)) * 3600 + minute(col(ts)) * 60 + second(col(ts))


def format_time_of_day(seconds: ColumnOrName) -> Column:
    """Format seconds since midnight as ``HH:mm:ss``."""
    parts = (
        integer_divide(seconds, 3600),
        integer_divide(seconds, 60) % 60,
        col(seconds) % 60,
    )
    hh, mm, ss = (lpad(part.cast("string"), 2, "0") for part in parts)
    return concat(hh, lit(":"), mm, lit(":"), ss)


def time_of_day(ts: ColumnOrName) -> Column:
    """Format the time component of a timestamp as ``HH:mm:ss``."""
    return format_time_of_day(second_of_day(ts))
