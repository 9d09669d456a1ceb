"""Sums, means and percentages computed with exact decimal arithmetic before rounding.

Floating-point sums depend on row order, so a rounded total could change with the partitioning or
after a retry. These aggregates use each value's printed decimal representation, sum the integer and
fractional parts separately, and round once, half away from zero. This covers 25 integer digits and
24 fractional digits. Larger values do not fit a decimal type that can be summed, so they are summed
separately as doubles.

High-precision decimals are slow, so typical values (small magnitude, few decimal places) take a fast
path that sums two integers: units and millionths. Both are below one million, so 9 trillion rows can
be summed without overflow.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_LARGE_VALUE_THRESHOLD = 1e25
_MILLION = 1_000_000
# For larger means, the half-unit count would overflow 64 bits and a double could not represent the decimal places.
_MAX_ROUNDED_MEAN = 4e14


@dataclass(frozen=True)
class ExactSum:
    """Partial aggregates of an exact sum, which can be stored as a subtotal and re-aggregated."""

    whole: Column
    fraction: Column
    vast: Column
    count: Column

    @classmethod
    def of(cls, value: Column) -> "ExactSum":
        """Build the exact sum of a group's non-null values."""
        magnitude = F.abs(value)
        millionths = F.rint(value * _MILLION)
        zero = F.lit(0)
        use_fast_path = (magnitude < _MILLION) & (millionths / _MILLION == value)
        fast_integer = F.when(use_fast_path, value).cast("bigint")
        fast_fraction_sum = F.sum(
            F.when(use_fast_path, millionths).cast("bigint") - fast_integer * _MILLION
        ) * F.lit(Decimal("1E-6"))

        fallback_integer = F.when(
            ~use_fast_path & (magnitude < _LARGE_VALUE_THRESHOLD),
            (value - value % 1).cast("decimal(28, 0)"),
        )
        # A large double represents multiples of 1/8 exactly, but its string form loses decimal places.
        fallback_fraction = (
            F.when(use_fast_path, None)
            .when(value % 0.125 == 0, (value % 1).cast("decimal(27, 24)"))
            .when(magnitude < 1, value.cast("decimal(27, 24)"))
            .otherwise((value.cast("decimal(36, 20)") % 1).cast("decimal(27, 24)"))
        )
        return cls(
            F.coalesce(F.sum(fast_integer), zero)
            + F.coalesce(F.sum(fallback_integer), zero),
            F.coalesce(fast_fraction_sum.cast("decimal(19, 6)"), zero)
            + F.coalesce(F.sum(fallback_fraction), zero),
            F.sum(F.when(magnitude >= _LARGE_VALUE_THRESHOLD, value).otherwise(0.0)),
            F.count(value),
        )

    @classmethod
    def of_subtotals(cls, prefix: str) -> "ExactSum":
        """Re-aggregate a group's subtotals from the columns produced by `subtotal(prefix)`."""
        return cls(
            *[
                F.sum(f"{prefix}_{field}")
                for field in ("whole", "fraction", "vast", "count")
            ]
        )

    def subtotal(self, prefix: str) -> list[Column]:
        """Return the unrounded partial aggregates as columns named `<prefix>_<field>`."""
        return [
            column.alias(f"{prefix}_{field}") for field, column in vars(self).items()
        ]

    @property
    def ordinary(self) -> Column:
        """The sum as a single decimal, excluding the large values in `vast`; null on overflow.

        Any remainder past the twelfth decimal place is replaced by a 5, so rounding to fewer places is unaffected.
        """
        midpoint = (F.floor(self.fraction, 12) + F.ceil(self.fraction, 12)) * F.lit(
            Decimal("0.5")
        )
        return self.whole.try_cast("decimal(24, 0)") + midpoint

    def total(self, places: int | None = 2) -> Column:
        """Return the sum, rounded unless `places` is None, or null if there are no values."""
        if places is None:
            decimal_sum = F.try_add(
                self.whole.try_cast("decimal(13, 0)"), self.fraction
            )
        else:
            decimal_sum = F.round(self.ordinary, places)
        double_sum = F.coalesce(
            decimal_sum.cast("double"),
            self.whole.cast("double") + self.fraction.cast("double"),
        )
        return F.when(self.count > 0, double_sum + self.vast)

    def mean(self, places: int = 2) -> Column:
        """Return the rounded mean, or null if there are no values."""
        approx_mean = F.try_divide(self.total(places=None), self.count)
        can_round_exactly = (self.vast == 0) & (F.abs(approx_mean) < _MAX_ROUNDED_MEAN)
        return F.coalesce(
            F.when(
                can_round_exactly, _rounded_quotient(self.ordinary, self.count, places)
            ),
            approx_mean,
        )


def rounded_sum(value: Column) -> Column:
    """Return a group's sum rounded to two decimal places (paise), or null if there are no values."""
    return ExactSum.of(value).total()


def rounded_percent(numerator: Column, denominator: Column, places: int = 3) -> Column:
    """Return the ratio of two counts as a rounded percentage, or null if `denominator` is 0."""
    return _rounded_quotient(
        (numerator * 100).cast("decimal(20, 0)"), denominator, places
    )


def _rounded_quotient(total: Column, count: Column, places: int) -> Column:
    # Count half-units with integer division, because decimal division would cause double rounding.
    half_unit = F.lit(Decimal(5).scaleb(-places - 1))
    half_unit_count = F.call_function(
        "div", F.abs(total), F.when(count > 0, count) * half_unit
    )
    rounded_units = F.call_function("div", half_unit_count + 1, F.lit(2))
    return F.when(total < 0, -rounded_units).otherwise(rounded_units) / 10**places
