"""Column expressions with the missing-value rules of the reports.

The reports were first written in R, whose missing-value rules differ from
SQL in a few places.  These helpers state each rule once:

* ``in_set``: set membership that is false, never NULL, for a NULL value
  (R's ``%in%``).
* ``flag_sum_positive``: "any flag set" as a sum of 0/1 casts, so a single
  unknown flag makes the whole test unknown (R's ``f1 + f2 > 0``).
* ``paste_na``: concatenation that writes a NULL part as ``'NA'`` (R's
  ``paste0``).
* ``root``, ``prefix``: substring tests on codes as delivered.
* ``in_ranges``: half-open string ranges in binary order.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """The text without white space around it: blanks, tabs, line ends, no-break spaces."""
    return F.btrim(col(c), F.lit(" \t\n\v\f\r\u00a0"))


def in_set(c: str | Column, values: Iterable[str]) -> Column:
    """Membership that is false for NULL input."""
    return F.coalesce(col(c).isin(list(values)), F.lit(False))


def is_eq(c: str | Column, value) -> Column:
    """Equality that is false, not NULL, on a NULL input."""
    return F.coalesce(col(c) == F.lit(value), F.lit(False))


def root(c: str | Column = "ghm", n: int = 5) -> Column:
    """The first ``n`` characters of a code (a case group's root by default)."""
    return F.substring(col(c), 1, n)


def prefix(c: str | Column, p: str) -> Column:
    """First characters equal ``p``; NULL when the code is NULL."""
    return F.substring(col(c), 1, len(p)) == F.lit(p)


def in_ranges(c: str | Column, ranges: Sequence[tuple[str, str]]) -> Column:
    """``c`` lies in one of the half-open ranges ``[lo, hi)``, binary order.

    A NULL value gives NULL, as a comparison on a missing value would.
    """
    x = col(c)
    out = None
    for lo, hi in ranges:
        term = (x >= F.lit(lo)) & (x < F.lit(hi))
        out = term if out is None else (out | term)
    return out


def flag_sum_positive(flags: Sequence[Column]) -> Column:
    """Sum of the flags as 0/1 is positive; NULL if any flag is NULL."""
    total = None
    for f in flags:
        term = f.cast("int")
        total = term if total is None else total + term
    return total > F.lit(0)


def paste_na(*parts: str | Column) -> Column:
    """Concatenate, writing NULL parts as the text ``'NA'``."""
    return F.concat(*[F.coalesce(col(p), F.lit("NA")) for p in parts])


def count_true(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false); 0 on no rows."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("long")


def sum_where(value: str | Column, cond: Column) -> Column:
    """Sum of ``value`` over rows where ``cond`` is true, NULLs skipped, 0 on no rows."""
    return F.coalesce(F.sum(F.when(cond, col(value))), F.lit(0)).cast("long")
