"""Arithmetic on ``TIMESTAMP_NTZ`` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    current_timezone,
    dayofmonth,
    expr,
    floor,
    hour,
    lit,
    localtimestamp,
    make_timestamp_ntz,
    month,
    year,
)


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def epoch_minutes(timestamp: Column) -> Column:
    """Return the number of whole minutes since the Unix epoch."""
    return floor(
        seconds_between(expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp) / 60
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which converts via the session time zone."""
    date_parts = (year(timestamp), month(timestamp), dayofmonth(timestamp))
    return make_timestamp_ntz(*date_parts, hour(timestamp), lit(0), lit(0))


def utc_now() -> Column:
    return convert_timezone(current_timezone(), lit("UTC"), localtimestamp())
