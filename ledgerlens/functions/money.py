"""Money as exact integer cents.

Summing doubles makes threshold tests depend on summation order, which
differs between runs and partitionings. Amounts are converted to whole cents
once, and every comparison after that is done on integers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Cents from here on don't fit into a bigint.
TOO_LARGE = 2.0**63


def to_cents(amount: Column) -> Column:
    """Whole cents of a double amount, rounded half away from zero.

    NULL for NULL, NaN and infinite amounts and for those whose cents don't fit into a bigint.
    """
    cents = amount * F.lit(100.0)
    usable = amount.isNotNull() & ~F.isnan(amount) & (F.abs(cents) < F.lit(TOO_LARGE))
    return F.when(usable, F.round(cents, 0).cast("bigint"))


def exact_sum(cents: Column) -> Column:
    """Sum of bigint or exact cents as ``decimal(38,0)``, which large amounts can't overflow."""
    return F.sum(cents.cast("decimal(28,0)"))


def as_bigint(cents: Column) -> Column:
    """Exact cents as the bigint of a result column; NULL if they don't fit."""
    return cents.try_cast("bigint")


def cents_text(cents: Column) -> Column:
    """Cents as a plain decimal with two places, e.g. ``123456`` -> ``1234.56``.

    Built from integer parts so no floating-point formatting can creep in.
    """
    magnitude = F.abs(cents.cast("decimal(38,0)"))
    units = F.floor(magnitude / F.lit(100))
    frac = F.pmod(magnitude, F.lit(100)).cast("int")
    sign = F.when(cents < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, units.cast("string"), F.lit("."), F.lpad(frac.cast("string"), 2, "0"))
