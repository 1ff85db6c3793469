"""Numeric helpers: lenient text-to-number casts, exact means and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_MIN, _INT_MAX = -2147483648, 2147483647


def lenient_number(text: Column, type_name: str) -> Column:
    """Read ``text`` as a number of ``type_name`` ('int' or 'decimal(p,s)').

    The text (sign, digits, point, exponent) is rounded half away from zero
    to the type's scale.  Anything that is not a number, or does not fit the
    type, gives NULL instead of failing: ``'12.5'`` -> 13, ``'8.2e3'`` -> 8200,
    ``'12.345'`` -> 12.35, ``'n/a'``, ``'NaN'``, ``''``, ``'3000000000'`` -> NULL.
    """
    if type_name == "int":
        # Decimal rounding is half away from zero; integers go through a whole
        # decimal so fractional text rounds instead of failing.
        whole = text.try_cast("decimal(38,0)")
        return F.when(whole.between(_INT_MIN, _INT_MAX), whole.cast("int"))
    return text.try_cast(type_name)


def strict_int(col: Column, what: str = "id") -> Column:
    """Cast a bigint to int, failing the job on a value outside int."""
    return F.when(col.isNull(), F.lit(None).cast("int")).when(
        col.between(_INT_MIN, _INT_MAX), col.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} does not fit int: "), col.cast("string"))).cast("int"))


def mean_double(col: Column) -> Column:
    """Mean of the non-NULL values as double, NULL when there are none.

    The sum is exact (long for integers, decimal for decimals) and divided
    once, so the result does not depend on how rows were partitioned.
    """
    return F.try_divide(F.sum(col).cast("double"), F.count(col))


def round2(col: Column) -> Column:
    """Round a double to 2 places, half away from zero."""
    return F.round(col, 2)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
