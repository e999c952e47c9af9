"""Built-in column expressions used across the operators.

Everything here is a plain ``pyspark.sql.functions`` expression, so it stays
inside whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's ``str.strip()`` removes: ASCII controls \t \n \v \f \r,
# the separators \x1c-\x1f, space, NEL, no-break space, Ogham space mark,
# the en quad to hair space range U+2000-U+200A, line and paragraph
# separators, narrow no-break space, medium mathematical space and the
# ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; keep case and inner spaces."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL so that aggregates skip it, as pandas does."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round as pandas' ``Series.round`` does: scale in binary floating point,
    round half to even, scale back. ``round``/``bround`` round the decimal
    representation instead and disagree on values such as 1.015."""
    scale = float(10 ** digits)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-null values, summed exactly in decimal.

    A floating-point ``avg`` depends on summation order, which moves values
    that sit on a rounding tie; a decimal sum does not, and it has room for ten
    billion of the largest values. Those too large for DECIMAL(28, 6) are summed
    apart in floating point. Few groups have any, so that sum is mostly NULL and
    takes next to no room in a shuffle.
    """
    c = _col(c)
    exact = c.try_cast("decimal(28,6)")
    total, large = F.try_sum(exact).cast("double"), F.sum(F.when(exact.isNull(), c))
    return F.try_divide(F.when(large.isNull(), total).otherwise(large + F.coalesce(total, F.lit(0.0))), F.count(c))


def exact_sums(c: Column, name: str) -> list[Column]:
    """What ``exact_mean_of_sums`` needs of one group: the exact sum and count of
    its values, and the plain sum and count of all, too large ones included."""
    exact = c.try_cast("decimal(28,6)")
    return [
        F.try_sum(exact).alias(f"{name}_exact"),
        F.count(exact).alias(f"{name}_exact_n"),
        F.sum(c).alias(f"{name}_sum"),
        F.count(c).alias(f"{name}_n"),
    ]


def exact_mean_of_sums(name: str) -> Column:
    """``exact_mean`` over several groups, from the ``exact_sums`` of each."""
    total, n = F.try_sum(f"{name}_exact").cast("double"), F.sum(f"{name}_n")
    all_exact = (F.sum(f"{name}_exact_n") == n) & total.isNotNull()
    return F.when(all_exact, F.try_divide(total, n)).otherwise(F.try_divide(F.sum(f"{name}_sum"), n))


def percent(part: Column | str, whole: Column | str, digits: int = 2) -> Column:
    """``part / whole * 100``, in that order, rounded half-even."""
    return round_half_even(F.try_divide(_col(part), _col(whole)) * F.lit(100.0), digits)


def month_label(c: Column | str) -> Column:
    """Calendar month of a timestamp as 'yyyy-MM'."""
    return F.date_format(_col(c), "yyyy-MM")


def has_variance(x: Column | str, y: Column | str) -> Column:
    """True when ``x`` takes at least two values over the rows where both are set.

    A variance computed by merging partitions can be a tiny positive number
    for a constant column, so the guard compares min and max instead.
    """
    x, y = _col(x), _col(y)
    both = x.isNotNull() & y.isNotNull()
    return F.min(F.when(both, x)) < F.max(F.when(both, x))


def pearson(y: Column | str, x: Column | str) -> Column:
    """Pearson's correlation over complete pairs; NULL with fewer than two
    pairs or when either side has no variance, never an error.

    ``corr`` raises on a constant column under ANSI mode, so this uses the
    ``regr_*`` moments, which also skip incomplete pairs.
    """
    y, x = _col(y), _col(x)
    guard = (F.regr_count(y, x) >= 2) & has_variance(x, y) & has_variance(y, x)
    value = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return F.when(guard, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value)))


def scaled_quantiles(c: Column | str, quantiles: list[float], digits: int = 2) -> list[Column]:
    """Linearly interpolated quantiles, rounded half-even to ``digits`` decimals.

    The values are scaled before ``percentile``, and one that has at most
    ``digits`` decimals becomes a whole number. Interpolating between whole
    numbers at a quarter step is exact in binary, so a quantile half-way
    between two rounded values is rounded to even, not to whichever side the
    floating-point interpolation lands on. Other values keep all their digits.
    """
    scale = float(10 ** digits)
    exact = _col(c).cast("double") * F.lit(scale)
    scaled = F.when(F.abs(exact - F.rint(exact)) < 1e-6, F.rint(exact)).otherwise(exact)
    q = F.percentile(scaled, F.array(*[F.lit(x) for x in quantiles]))
    return [F.rint(F.element_at(q, i + 1)) / F.lit(scale) for i in range(len(quantiles))]
