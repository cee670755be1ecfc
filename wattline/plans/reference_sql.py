"""Building blocks of the reference SQL (DuckDB dialect) that restates several jobs.

The SQL is a second, independent statement of what a job returns, used by the
tests to compare results.  Rounding is done exactly: doubles are rounded on
their shortest decimal text, and ratios are rounded with integer arithmetic on
values scaled to whole tenths, so rounding ties give the same answer as in Spark.
"""

from __future__ import annotations

from collections.abc import Sequence


def round_text(expr: str, scale: int = 1, to_type: str = "DECIMAL(10,1)") -> str:
    """Round a double half away from zero on its shortest decimal text."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,20)), {scale}) AS {to_type})"


def round_float(expr: str, scale: int = 1, to_type: str = "DECIMAL(10,1)") -> str:
    """Widen a float to double, then round as :func:`round_text`."""
    return round_text(f"CAST({expr} AS DOUBLE)", scale, to_type)


def latest_rows(table: str, keys: Sequence[str], order: Sequence[str], where: str = "TRUE") -> str:
    """One row per key: greatest ``order`` left to right, NULL lowest."""
    ranking = ", ".join(f"{c} DESC NULLS LAST" for c in order)
    return (f"(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY "
            f"{', '.join(keys)} ORDER BY {ranking}) AS _rn FROM {table} WHERE {where}) WHERE _rn = 1)")


def rounded_ratio(num: str, den: str, digits: int) -> str:
    """``num / den`` rounded half away from zero to ``digits`` decimals, exactly, as a decimal.

    ``num`` and ``den`` are integers (HUGEINT); NULL when ``den`` is 0 or NULL.
    """
    scale = 10 ** digits
    n = f"(CAST({num} AS HUGEINT) * {scale})"
    d = f"CAST({den} AS HUGEINT)"
    magnitude = f"((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN sign({n}) * sign({d}) < 0 THEN -{magnitude} ELSE {magnitude} END)"
    return (f"(CASE WHEN {d} = 0 OR {d} IS NULL THEN NULL ELSE "
            f"CAST(CAST({signed} AS DECIMAL(38,0)) / {scale} AS DECIMAL(38,{digits})) END)")


def tenths(expr: str) -> str:
    """A one-decimal value as a whole number of tenths."""
    return f"CAST(({expr}) * 10 AS HUGEINT)"
