"""Column helpers for aliasing, missing values, monetary amounts and timestamp arithmetic."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    floor,
    isnan,
    lit,
    map_from_arrays,
    nullif,
    regexp_extract,
    timestamp_seconds,
    trunc,
    typeof,
    unix_micros,
    when,
)

ColumnOrName = Column | str

MONEY_TYPE = "decimal(28,2)"


def as_column(value: ColumnOrName) -> Column:
    """Return a Column given a column or its name, as Spark's built-in functions accept."""
    return col(value) if isinstance(value, str) else value


def alias_columns(fields: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in `select`, `agg` or `struct`."""
    return [value.alias(name) for name, value in fields.items()]


def named_map(fields: Mapping[str, Column]) -> Column:
    """Build a map from names to expressions of one type; `explode` yields one row per entry."""
    return map_from_arrays(lit(list(fields)), array(*fields.values()))


def is_present(value: ColumnOrName) -> Column:
    """Return whether a string, number or boolean is present: not null, '', 0, NaN or false.

    The strings '0' and 'false' count as present. The type check is constant-folded at plan time.
    """
    value = as_column(value)
    data_type = typeof(value)
    non_zero = value.try_cast("boolean")
    return value.isNotNull() & (
        when(data_type == "string", value.cast("string") != "")
        .when(
            data_type.isin("float", "double"),
            non_zero & ~isnan(value.try_cast("double")),
        )
        .otherwise(non_zero)
    )


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null. Whitespace-only strings are left unchanged."""
    return nullif(as_column(text), lit(""))


def parse_leading_integer(value: ColumnOrName) -> Column:
    """Parse the leading integer of a value, returning null if there is none or it overflows.

    Numbers are truncated toward zero. Strings yield their leading digits after optional whitespace
    and sign, so ' -7x' is -7, '1e3' is 1 and '.5' is null.
    """
    value = as_column(value)
    leading_digits = regexp_extract(value.cast("string"), r"(?U)^\s*([+-]?[0-9]+)", 1)
    return when(typeof(value) == "string", leading_digits.try_cast("long")).otherwise(
        value.try_cast("long")
    )


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0, e.g. for a missing count or a sum over no rows."""
    return coalesce(value, lit(0))


def money_sum(amount: ColumnOrName) -> Column:
    """Aggregate the non-null amounts into an exact sum, or 0 if there are none."""
    return or_zero(F.sum(amount)).cast(MONEY_TYPE)


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(as_column(timestamp).cast("date"), "month")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return exact seconds between two naive timestamps, regardless of the session time zone."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def parse_timestamp_ntz(text: str) -> Column:
    """Parse an ISO 8601 string into a `timestamp_ntz` literal."""
    return lit(text).cast("timestamp_ntz")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return exact seconds from 1970-01-01 to a naive timestamp."""
    return seconds_between(parse_timestamp_ntz("1970-01-01"), timestamp)


def time_bucket(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Return a timestamp's bucket index, with the bucket `interval` floored to whole seconds."""
    return floor(epoch_seconds(timestamp) / (interval // timedelta(seconds=1))).cast(
        "long"
    )


def as_utc_instant(timestamp: ColumnOrName) -> Column:
    """Interpret a naive timestamp as UTC, regardless of the session time zone."""
    return timestamp_seconds(epoch_seconds(timestamp))


def as_utc_timestamp_ntz(instant: ColumnOrName) -> Column:
    """Convert an instant to a UTC `timestamp_ntz`, regardless of the session time zone."""
    return parse_timestamp_ntz("1970-01-01") + lit(
        timedelta(microseconds=1)
    ) * unix_micros(instant)


def utc_now() -> Column:
    """Return the current query's start time as a UTC `timestamp_ntz`."""
    return as_utc_timestamp_ntz(current_timestamp())
