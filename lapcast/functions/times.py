"""Durations and instants. Nothing here depends on the session's time zone."""

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DayTimeIntervalType, LongType

NANOS_PER_SECOND = 1e9
MICROS_PER_SECOND = 1e6
SECONDS_PER_HOUR = 3600

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def nanos_to_seconds(nanoseconds: Column | str) -> Column:
    """A duration in nanoseconds as fractional seconds."""
    return (
        F.col(nanoseconds) if isinstance(nanoseconds, str) else nanoseconds
    ) / NANOS_PER_SECOND


def with_seconds_columns(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add ``<name>_s`` for each listed duration: a bigint of nanoseconds or a day-time interval.

    A listed column that is absent or of another type is skipped.
    """
    kinds = {field.name: field.dataType for field in rows.schema}
    converted = {}
    for name in columns:
        if isinstance(kinds.get(name), LongType):
            converted[f"{name}_s"] = nanos_to_seconds(name)
        elif isinstance(kinds.get(name), DayTimeIntervalType):
            converted[f"{name}_s"] = (
                F.col(name).cast("interval second").cast("decimal(20,6)").cast("double")
            )
    return rows.withColumns(converted)


def to_utc(moment: datetime) -> datetime:
    """``moment`` in UTC; one without a zone is taken to be so already."""
    return (
        moment.astimezone(timezone.utc)
        if moment.tzinfo
        else moment.replace(tzinfo=timezone.utc)
    )


def timestamp_literal(moment: datetime) -> Column:
    return F.lit(to_utc(moment))


def utc_ntz_to_timestamp(utc_clock: Column) -> Column:
    """The instant at which a UTC clock shows the given zoneless time."""
    return F.timestamp_seconds((utc_clock - F.expr(_EPOCH)).cast("decimal(20,6)"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed seconds from one instant to another, unaffected by daylight saving."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def format_run_timestamp(moment: Column | str) -> Column:
    """An instant in UTC as ``YYYYMMDD_HHMMSS``."""
    utc_clock = F.expr(_EPOCH) + F.unix_seconds(moment).cast("interval second")
    return F.translate(utc_clock.cast("string"), " -:", "_")
