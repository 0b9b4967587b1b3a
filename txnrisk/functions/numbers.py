"""Numeric helpers for handling nulls, NaN and infinities, and for exact decimal formatting."""

import math

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    coalesce,
    col,
    lit,
    log1p,
    pmod,
    rint,
    signum,
    try_divide,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null. Spark orders NaN above infinity, so one comparison covers both."""
    return when(F.abs(value) < math.inf, as_column(value))


def is_finite(value: ColumnOrName) -> Column:
    """Return false for null, NaN and infinities, and true otherwise. The result is never null."""
    return finite(value).isNotNull()


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_finite(value: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum the finite values in rows matching `condition`, returning 0 if there are none."""
    finite_values = (
        finite(value) if condition is None else when(condition, finite(value))
    )
    return zero_if_null(F.sum(finite_values))


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0 or either operand is null."""
    return zero_if_null(try_divide(numerator, denominator))


def signed_log(value: ColumnOrName) -> Column:
    """Apply the signed log transform sign(x) * ln(1 + |x|), which is monotonically non-decreasing."""
    return signum(value) * log1p(F.abs(value))


def floor_to_multiple(value: ColumnOrName, width: int) -> Column:
    """Round an integer down to a multiple of `width`, toward negative infinity."""
    return as_column(value) - pmod(value, lit(width))


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division without casting to double."""
    return call_function("div", dividend, lit(divisor))


def round_exact(value: ColumnOrName, decimals: int) -> Column:
    """Round a double's exact binary value to `decimals` places (1 to 9), with ties to even.

    `round` and `bround` use the shortest decimal representation instead, so they round 2.675, which is stored as
    2.67499..., to 2.68. This function breaks apparent ties using the floating-point error from scaling the fraction.
    """
    number, scale = as_column(value), 10**decimals
    fraction = number % 1
    scaled = fraction * scale
    leading_bits = fraction.cast("float").cast("double")
    scaling_error = leading_bits * scale - scaled + (fraction - leading_bits) * scale
    digits = rint(
        when(F.abs(scaled % 1) == 0.5, scaled + signum(scaling_error) / 4).otherwise(
            scaled
        )
    )
    rounded = number.try_cast("long") + (digits / scale).try_cast(
        f"decimal({decimals + 1}, {decimals})"
    )
    return coalesce(rounded.cast("double"), number)


def format_fixed_point(
    value: ColumnOrName, decimals: int, grouped: bool = False
) -> Column:
    """Format a double as a string with `decimals` decimal places, rounded like `round_exact`.

    Uses a Python UDF because Spark's `format_number` gets the cents of large amounts wrong. Intended for
    low-volume, human-readable output such as alerts.
    """
    format_spec = f"{',' if grouped else ''}.{decimals}f"

    @arrow_udf("string")
    def format_numbers(numbers: pa.Array) -> pa.Array:
        return pa.array(
            [
                None if n is None else format(n, format_spec)
                for n in numbers.to_pylist()
            ],
            pa.string(),
        )

    return format_numbers(value)
