"""Integer arithmetic and metric expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def integer_divide(value: ColumnOrName, divisor: int | Column) -> Column:
    """Perform integer division. Unlike ``/``, this is exact for all 64-bit values."""
    return F.call_function("div", to_column(value), F.lit(divisor))


def floor_to_multiple(value: ColumnOrName, step: int) -> Column:
    """Round towards negative infinity to a multiple of ``step``."""
    return to_column(value) - F.pmod(to_column(value), F.lit(step))


def zero_if_null(value: ColumnOrName) -> Column:
    """Coalesce a null count (e.g. from an outer join or an empty sum) to 0 and cast to long."""
    return F.coalesce(value, F.lit(0)).cast("long")


def total(value: ColumnOrName) -> Column:
    """Sum a column as a long, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(value))


def byte_size(text: ColumnOrName) -> Column:
    """Return the UTF-8 byte length of a string, or 0 for null."""
    return zero_if_null(F.octet_length(text))


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Compute a percentage rounded half up to one decimal place, or null if the denominator is 0.

    Uses integer arithmetic because floating-point error can make an exact half round down.
    """
    divisor = F.nullif(to_column(denominator), F.lit(0))
    return integer_divide(to_column(numerator) * 2000 + divisor, divisor * 2) / 10


def is_true(flag: ColumnOrName) -> Column:
    """Check whether a boolean column is true, treating null as false."""
    return to_column(flag).eqNullSafe(True)
