"""Race date and load date expressions, all independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def to_race_date(col_name: str = "race_date") -> Column:
    """Parse a column as a strict yyyy-MM-dd date, returning null for invalid values."""
    date_str = F.col(col_name).cast("string")
    return F.when(
        date_str.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), date_str.try_cast("date")
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def loaded_before(cutoff_date: date, timestamp_col: str = "loaded_at") -> Column:
    """Check whether ``timestamp_col`` is before the start of ``cutoff_date`` in UTC."""
    return F.col(timestamp_col) < F.lit(datetime.combine(cutoff_date, time.min, UTC))
