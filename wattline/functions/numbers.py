"""Numeric column expressions: locale numbers, decimal rounding, ratios, flags."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

STAGED_DECIMAL = "decimal(10,1)"

#: Digits with an optional sign, decimal point and exponent.  A cast alone also takes "12d" and "Infinity".
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parse_locale_number(text: Column, na_values: Sequence[str] = ("-", "")) -> Column:
    """Parse German-formatted numbers: ``1.234,56`` -> 1234.56, ``-5,10`` -> -5.1.

    Every ``.`` is a thousands separator and ``,`` the decimal point.  Values in
    ``na_values`` and text that is no number after the rewrite, such as NaN, give NULL.
    """
    cleaned = F.translate(text, ",.", ".")
    is_na = text.isin(*na_values) if na_values else F.lit(False)
    return F.when(~is_na & cleaned.rlike(NUMBER), cleaned.try_cast("double"))


def round_half_up(value: Column, scale: int = 1, to_type: str | None = STAGED_DECIMAL) -> Column:
    """Round half away from zero on the value's shortest decimal form.

    ``F.round`` on a double rounds the shortest decimal representation of the
    double (1.25 -> 1.3, -5.15 -> -5.2), and on decimals it is exact.  Floats must
    be widened to double first, which is exact.
    """
    rounded = F.round(value, scale)
    return rounded.cast(to_type) if to_type else rounded


def round_to_whole(value: Column) -> Column:
    """Round half away from zero to a whole number, as bigint (359.6 -> 360)."""
    return F.round(value.cast("double"), 0).cast("bigint")


def null_as_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))


def safe_ratio(numerator: Column, denominator: Column, scale: int | None = 4) -> Column:
    """``numerator / denominator``; NULL when the denominator is 0 or NULL."""
    ratio = F.try_divide(numerator, denominator)
    return F.round(ratio, scale) if scale is not None else ratio


def threshold_flag(value: Column, low: float = 0, high: float = 150,
                   labels: Sequence[str] = ("Negative", "High Spike", "Normal")) -> Column:
    """``< low`` -> labels[0], ``> high`` -> labels[1], anything else (NULL too) labels[2]."""
    below, above, normal = labels
    return (F.when(value < F.lit(low), F.lit(below))
            .when(value > F.lit(high), F.lit(above))
            .otherwise(F.lit(normal)))


def weighted_index(weights: Mapping[str, str | Decimal], null_as: int = 0) -> Column:
    """Exact decimal weighted sum of columns, NULL counted as ``null_as``.

    ``weights`` maps a column name to its weight; weights are not normalised.
    """
    total = None
    for name, weight in weights.items():
        term = F.coalesce(F.col(name), F.lit(null_as)) * F.lit(Decimal(str(weight)))
        total = term if total is None else total + term
    return total
