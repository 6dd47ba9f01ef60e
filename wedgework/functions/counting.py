"""Exact counting formulas. Each divides before multiplying to avoid intermediate overflow."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_INTEGER = "decimal(38,0)"


def _to_column(value: Column | str) -> Column:
    return F.expr(value) if isinstance(value, str) else value


def to_wide_integer(n: Column | str) -> Column:
    """Cast a count to decimal(38,0), for products that would overflow 64 bits."""
    return _to_column(n).cast(WIDE_INTEGER)


def choose2(n: Column | str, result_type: str = "bigint") -> Column:
    """Return the binomial coefficient C(n, 2)."""
    n = _to_column(n).cast("bigint")
    return F.shiftright(n, 1).cast(result_type) * (n - 1).bitwiseOR(1)


def choose3(n: Column | str) -> Column:
    """Return the binomial coefficient C(n, 3) as decimal(38,0)."""
    n = _to_column(n).cast("bigint")
    n_minus_1_choose2 = choose2(F.greatest(n - 1, F.lit(0)), WIDE_INTEGER)
    n_div_3 = F.call_function("div", n, F.lit(3))
    n_div_6 = F.call_function("div", n, F.lit(6))
    return (
        F.when(n % 3 == 0, n_div_3 * n_minus_1_choose2)
        .when(n % 3 == 2, n_div_3 * choose2(n, WIDE_INTEGER))
        .when(n % 6 == 1, to_wide_integer(n) * n_div_6 * (n - 2))
        .otherwise(to_wide_integer(F.shiftright(n, 1)) * n_div_3 * (n - 2))
    )


def safe_divide(
    numerator: Column | str, denominator: Column | str, default: float | None = None
) -> Column:
    """Return ``numerator / denominator`` as a double, or ``default`` on null or zero division."""
    quotient = F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )
    return quotient if default is None else F.coalesce(quotient, F.lit(default))
