"""Numeric expressions for monetary amounts, counts, ratios and rounding."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from rarefold.functions.columns import column

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def as_double(value: str | Column) -> Column:
    """Cast a number or boolean to double. NaN becomes null, the library's only missing value."""
    return F.nanvl(column(value).cast("double"), F.lit(None).cast("double"))


def as_money(value: str | Column) -> Column:
    """Cast an amount to a decimal with two fractional digits."""
    return column(value).cast(MONEY)


def parse_exact_decimal(text: Column, dtype: DecimalType) -> Column:
    """Parse a string as a decimal, returning null if `dtype` cannot represent it exactly.

    For example, a scale of 2 accepts 12.340 but not 12.345.
    """
    pattern = r"\A\s*([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d+))?\s*\z"
    sign, integer, fraction, exp_text = (
        F.regexp_extract(text, pattern, n) for n in (1, 2, 3, 4)
    )
    # Normalise to significand * 10^exponent so that leading and trailing zeros do not matter.
    digits = F.ltrim(F.concat(integer, fraction), F.lit("0"))
    significand = F.rtrim(digits, F.lit("0"))
    shift = F.length(digits) - F.length(significand) - F.length(fraction)
    exponent = F.coalesce(exp_text.try_cast("double"), F.lit(0)) + shift
    is_exact = exponent.between(
        -dtype.scale, dtype.precision - dtype.scale - F.length(significand)
    )
    normalised = F.concat(
        sign, significand, F.lit("E"), exponent.try_cast("int").cast("string")
    )
    plain_pattern = rf"\A-?\d{{1,18}}(\.\d{{0,{dtype.scale}}})?\z"
    return (
        F.when(text.rlike(plain_pattern), text)
        .when(text.rlike(pattern), F.when(digits == "", "0").when(is_exact, normalised))
        .try_cast(dtype)
    )


def money_sum(amount: str | Column) -> Column:
    """Sum amounts exactly, returning null if there are no non-null values."""
    return F.sum(column(amount)).cast(MONEY_TOTAL)


def money_sum_or_zero(amount: str | Column) -> Column:
    """Sum amounts exactly, returning 0 if there are no non-null values."""
    return F.coalesce(money_sum(amount), F.lit(0).cast(MONEY_TOTAL))


def approx_distinct_count(value: str | Column) -> Column:
    """Estimate the number of distinct non-null values in a group, independent of row order."""
    # Hash the values first because the sketch ignores empty strings.
    hashes = F.when(column(value).isNotNull(), F.xxhash64(column(value)))
    sketch = F.hll_sketch_agg(hashes, DISTINCT_SKETCH_BITS)
    # Union the sketch with itself: an unmerged sketch's estimate depends on update order.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return F.try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def ratio_or_zero(numerator: str | Column, denominator: str | Column) -> Column:
    """Divide as doubles, returning 0 if the denominator is 0, as is usual for classifier metrics."""
    return F.coalesce(ratio(numerator, denominator), F.lit(0.0))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient of non-negative integers or decimals."""
    return F.call_function("div", dividend, F.lit(divisor))


def decimal_literal(number: float) -> Column:
    """Create a decimal literal from a number's string form, so that 0.1 * 30 is exactly 3."""
    return F.lit(Decimal(str(number)))


def rounded_ratio(
    numerator: str | Column,
    denominator: str | Column,
    dtype: DecimalType,
    times: int = 1,
) -> Column:
    """Compute `times * numerator / denominator`, rounding half away from zero.

    Inputs must be integers or decimals. Spark's decimal division already rounds, and rounding
    twice can change the last digit. Integer division in units of the last decimal place avoids
    this. Returns null if the denominator is 0.
    """
    numerator = column(numerator)
    denominator = column(denominator)
    divisor = F.abs(F.when(denominator != 0, denominator))
    unscaled = floor_div(
        F.abs(numerator) * decimal_literal(2 * times * 10**dtype.scale) + divisor,
        divisor * decimal_literal(2),
    )
    signed = F.when((numerator < 0) != (denominator < 0), -unscaled).otherwise(unscaled)
    return (signed * F.lit(Decimal(1).scaleb(-dtype.scale))).cast(dtype)


def percent(
    numerator: str | Column,
    denominator: str | Column,
    dtype: DecimalType = DecimalType(18, 4),
) -> Column:
    """Return `numerator` as an exactly rounded percentage of `denominator`."""
    return rounded_ratio(numerator, denominator, dtype, times=100)
