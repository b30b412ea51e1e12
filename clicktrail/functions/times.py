"""Calendar arithmetic on Unix seconds. All of it is in UTC, whatever the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY


def floor_to(seconds: Column | str, step: int) -> Column:
    """The start of the ``step``-second period that holds ``seconds``, also before 1970."""
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    return (seconds - F.pmod(seconds, F.lit(step))).cast("long")


def utc_date(seconds: Column | str) -> Column:
    """The date of an instant."""
    return F.date_from_unix_date((floor_to(seconds, DAY) / DAY).cast("int"))


def week_start(date: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(date, F.weekday(date))


def to_epoch_seconds(instant: Column | str) -> Column:
    """A timestamp as exact Unix seconds, microseconds included."""
    return (F.unix_micros(instant).cast("decimal(19,0)") / 1_000_000).cast(
        "decimal(18,6)"
    )
