"""General helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(value), F.lit(0))


def ratio_or_zero(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide two columns, returning 0 if the divisor is zero or either input is null."""
    return F.coalesce(F.try_divide(dividend, divisor), F.lit(0.0))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def parse_int(text: ColumnOrName) -> Column:
    """Parse text as a 32-bit decimal integer, allowing surrounding spaces. Invalid input yields null."""
    text = as_column(text)
    return F.when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("int"))


def constant_array(numbers: Iterable[float], element_type: str = "int") -> Column:
    """Build a non-empty numeric array as a single literal in the query plan, regardless of its length."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast(
        f"array<{element_type}>"
    )


def constant_map(entries: Mapping[object, object]) -> Column:
    """Convert a small mapping to a map literal."""
    return F.create_map(*(F.lit(item) for entry in entries.items() for item in entry))


def utc_date(moment: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        floor_divide(F.unix_micros(moment), MICROS_PER_DAY).cast("int")
    )
