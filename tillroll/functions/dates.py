"""Date expressions. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, trunc, unix_date, when

from tillroll.functions import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400

# YYYY-MM-DD in ASCII digits; the calendar has no year 0.
DAY_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_day(text: ColumnOrName) -> Column:
    """Parse a YYYY-MM-DD string, returning null for any other format or an invalid date."""
    text = as_column(text)
    return when(text.rlike(rf"\A{DAY_PATTERN}\z"), text.try_cast("date"))


def month_start(date: ColumnOrName) -> Column:
    return trunc(date, "month")


def month_label(date: ColumnOrName) -> Column:
    """Format a date as YYYY-MM."""
    return substring_index(as_column(date).cast("string"), "-", 2)


def epoch_seconds(date: ColumnOrName) -> Column:
    """Return the Unix timestamp, in seconds, of midnight UTC on the given date."""
    return unix_date(date).cast("bigint") * SECONDS_PER_DAY
