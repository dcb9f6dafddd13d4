"""Time bucketing for Unix timestamps in seconds.

Buckets are computed arithmetically, so they do not depend on time zone or calendar settings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Period lengths in seconds, assuming 30-day months and 365-day years.
HOUR = 3600
DAY = 24 * HOUR
MONTH = 30 * DAY
YEAR = 365 * DAY

EPOCH_YEAR = 1970


def epoch_day(ts: Column) -> Column:
    """Return the number of whole UTC days since 1970-01-01."""
    return F.floor(ts / DAY)


def rating_year(ts: Column) -> Column:
    """Return the year ignoring leap days, so it starts some days before the calendar year."""
    return F.floor(ts / YEAR) + EPOCH_YEAR


def rating_hour(ts: Column) -> Column:
    """Round to the nearest UTC hour, ties to even. Hours 0 and 24 each cover half an hour."""
    return F.rint(F.pmod(ts, F.lit(DAY)) / HOUR).cast("long")


def age_bucket(ts: Column, first_ts: Column, period: int | Column = MONTH) -> Column:
    """Return the number of whole periods since ``first_ts``."""
    return F.floor(_seconds_since(ts, first_ts) / period)


def tenure_bucket(ts: Column, first_ts: Column, period: int | Column = MONTH) -> Column:
    """Bucket the time since ``first_ts`` so that bucket k covers periods [k**2, (k+1)**2)."""
    return F.floor(F.sqrt(_seconds_since(ts, first_ts) / period))


def _seconds_since(ts: Column, first_ts: Column) -> Column:
    """Return the seconds since ``first_ts``: 0 if ``ts`` is earlier, null if either is null."""
    return F.when(ts < first_ts, 0.0).otherwise(ts.cast("double") - first_ts)
