"""Sums, means and ratios of amounts.

Amounts are stored as doubles but summed exactly to 8 decimal places. As a result, totals are
deterministic regardless of partitioning, equal totals tie in rankings, and sales fully offset by
returns net to exactly zero, so ratios can detect a zero denominator.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    min_by,
    pmod,
    rint,
    struct,
    try_divide,
    try_multiply,
    when,
)

from tallyhouse.functions import ColumnOrName, as_column

_SCALE_FACTOR = 1e8
# At or above this magnitude, floating-point error can affect the eighth decimal place.
_LARGE_AMOUNT = 1e7
_LARGE_PRIME = 2**61 - 1


def to_exact_decimal(amount: ColumnOrName) -> Column:
    """Cast an amount to decimal(36,8). Invalid values with more than 28 integer digits become null."""
    return as_column(amount).try_cast("decimal(36,8)")


def exact_difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Subtract `right` from `left` without floating-point error, so that 1.01 - 1.00 is 0.01."""
    return (to_exact_decimal(left) - to_exact_decimal(right)).cast("double")


def exact_sum(amount: ColumnOrName) -> Column:
    """Aggregate: sum the non-null amounts, returning null if there are none.

    Integer and scaled fractional parts are summed separately as whole numbers, which doubles
    represent exactly up to 2^53. This is much cheaper than casting every row to decimal.
    """
    amount = as_column(amount)
    int_part = rint(amount)
    frac_part = when(F.abs(amount) < _LARGE_AMOUNT, amount - int_part).otherwise(
        exact_difference(amount, int_part)
    )
    int_sum = F.sum(int_part)
    frac_sum = F.sum(rint(frac_part * _SCALE_FACTOR)) / _SCALE_FACTOR
    return coalesce(
        (to_exact_decimal(int_sum) + to_exact_decimal(frac_sum)).cast("double"), int_sum
    )


def total(amount: ColumnOrName) -> Column:
    """Aggregate: sum the non-null amounts, returning 0 if there are none."""
    return coalesce(exact_sum(amount), lit(0.0))


def exact_mean(amount: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Average the non-null totals in a group, or over `window` if given."""
    amount_sum = F.sum(to_exact_decimal(amount))
    count = F.count(amount)
    if window is not None:
        amount_sum = amount_sum.over(window)
        count = count.over(window)
    return try_divide(amount_sum.cast("double"), count)


def deviation_from_mean(
    amount: ColumnOrName, amount_sum: ColumnOrName, count: ColumnOrName
) -> Column:
    """Subtract the mean, given as a decimal sum and a count, from `amount`. Dividing last avoids rounding error."""
    scaled = as_column(amount).try_cast("decimal(24,8)") * as_column(count).try_cast(
        "decimal(12,0)"
    )
    exact_deviation = try_divide(
        (scaled - to_exact_decimal(amount_sum)).cast("double"), count
    )
    return coalesce(
        exact_deviation,
        as_column(amount) - try_divide(as_column(amount_sum).cast("double"), count),
    )


def is_geometric_progression(
    first: ColumnOrName, second: ColumnOrName, third: ColumnOrName
) -> Column:
    """Check whether three amounts form an exact geometric progression (first * third == second * second).

    The products can overflow any decimal type, so they are compared modulo a large prime.
    """

    def mod_prime(value: Column) -> Column:
        return pmod(value.cast("decimal(38,0)"), lit(_LARGE_PRIME))

    a, b, c = (
        mod_prime(try_multiply(to_exact_decimal(x), lit(int(_SCALE_FACTOR))))
        for x in (first, second, third)
    )
    return mod_prime(a * c) == mod_prime(b * b)


def growth_rate(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the change as a fraction of `previous`, or null if `previous` is 0 or either value is null."""
    return try_divide(exact_difference(current, previous), previous)


def concentration(amount: ColumnOrName) -> Column:
    """Aggregate: compute the Herfindahl-Hirschman index (the sum of squared shares).

    Dividing the sum of squares by the squared total avoids a separate pass to compute shares.
    Returns null if the total is 0.
    """
    return try_divide(F.sum(F.pow(amount, 2)), F.pow(exact_sum(amount), 2))


def top_name_by_amount(name: ColumnOrName, amount: ColumnOrName) -> Column:
    """Aggregate: return the non-null name with the highest amount, breaking ties by name ascending."""
    name = as_column(name)
    return min_by(name, when(name.isNotNull(), struct(-as_column(amount), name)))


def weighted_count(condition: Column, weight: ColumnOrName) -> Column:
    """Aggregate: like `count_if`, but count each matching row `weight` times."""
    return F.sum(when(condition, as_column(weight)).otherwise(0))
