"""UTC date helpers, computed from epoch seconds so results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, lit, pmod, unix_seconds

DAY_SECONDS = 86_400


def day_start(epoch_seconds: Column) -> Column:
    """Truncate epoch seconds to the start of the UTC day. Also handles times before 1970."""
    return epoch_seconds - pmod(epoch_seconds, lit(DAY_SECONDS))


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / DAY_SECONDS).cast("int")
    )
