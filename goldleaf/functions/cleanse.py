"""Column-level cleansing rules.

Each helper returns a :class:`~pyspark.sql.Column`, so several rules can share one
``select`` and all of them read the raw row.  They use built-in functions only, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from goldleaf.schemas import NOT_AVAILABLE


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_key(c: str | Column) -> Column:
    """Join key that ignores case and trailing spaces: ``upper(rtrim(c))``."""
    return F.upper(F.rtrim(_col(c)))


def trim_spaces(c: str | Column) -> Column:
    """Remove spaces (U+0020 only) from both ends."""
    return F.trim(_col(c))


def decode_code(c: str | Column, mapping: Mapping[str, str], default: str = NOT_AVAILABLE) -> Column:
    """Map a trimmed, upper-cased code to its label; null or unknown codes give ``default``."""
    code = F.upper(F.trim(_col(c)))
    expr = None
    for key, label in mapping.items():
        expr = F.when(code == F.lit(key), F.lit(label)) if expr is None else expr.when(code == F.lit(key), F.lit(label))
    return expr.otherwise(F.lit(default))


def standardize_value(c: str | Column, aliases: Mapping[str, str], blank: str = NOT_AVAILABLE) -> Column:
    """Like :func:`decode_code`, but an unknown value passes through trimmed; null or blank gives ``blank``."""
    raw = _col(c)
    t = F.trim(raw)
    code = F.upper(t)
    expr = None
    for key, label in aliases.items():
        expr = F.when(code == F.lit(key), F.lit(label)) if expr is None else expr.when(code == F.lit(key), F.lit(label))
    return expr.when(raw.isNull() | (t == F.lit("")), F.lit(blank)).otherwise(t)


def category_of_key(c: str | Column, width: int = 5) -> Column:
    """The first ``width`` characters of a product key, with ``-`` turned into ``_``."""
    return F.replace(F.substring(_col(c), 1, width), F.lit("-"), F.lit("_"))


def product_of_key(c: str | Column, start: int = 7) -> Column:
    """A product key's characters from position ``start`` on (``''`` when shorter)."""
    return F.substr(_col(c), F.lit(start))


def strip_prefix(c: str | Column, prefix: str) -> Column:
    """Remove one leading ``prefix`` (compared ignoring case)."""
    raw = _col(c)
    return F.when(F.upper(raw).startswith(prefix.upper()), F.substr(raw, F.lit(len(prefix) + 1))).otherwise(raw)


def remove_separators(c: str | Column, sep: str = "-") -> Column:
    """Remove every occurrence of ``sep``."""
    return F.replace(_col(c), F.lit(sep), F.lit(""))


def null_after(c: str | Column, as_of) -> Column:
    """Null a date that is strictly after ``as_of``."""
    raw = _col(c)
    return F.when(raw <= F.lit(as_of), raw)


def prefer_source(primary: str | Column, fallback: str | Column, unknown: str = NOT_AVAILABLE) -> Column:
    """The primary value unless it is ``unknown`` or null, then the fallback, then ``unknown``."""
    p = _col(primary)
    return F.coalesce(F.when(p != F.lit(unknown), p), _col(fallback), F.lit(unknown))


_INT_DATE_SQL = """CASE WHEN {v} BETWEEN 10000000 AND 99999999
  AND ({v} DIV 100) % 100 BETWEEN 1 AND 12
  AND {v} % 100 BETWEEN 1 AND day(last_day(make_date(CAST({v} DIV 10000 AS INT), CAST(({v} DIV 100) % 100 AS INT), 1)))
THEN make_date(CAST({v} DIV 10000 AS INT), CAST(({v} DIV 100) % 100 AS INT), CAST({v} % 100 AS INT)) END"""


def int_to_date(c: str | Column) -> Column:
    """A ``yyyyMMdd`` integer as a date.

    Null when the value is null, at most 0, not exactly 8 characters as decimal text
    (a minus sign counts), or not a real calendar date.  The date is assembled
    arithmetically from its digits, which is much cheaper than parsing text; the
    month is checked before the month's last day is looked up.
    """
    if isinstance(c, str):
        return F.expr(_INT_DATE_SQL.format(v=f"CAST(`{c}` AS BIGINT)"))
    v = c.cast("long")
    year = F.floor(v / 10000).cast("int")
    month = (F.floor(v / 100) % 100).cast("int")
    day = (v % 100).cast("int")
    month_ok = (v >= 10000000) & (v <= 99999999) & (month >= 1) & (month <= 12)
    last_day = F.when(month_ok, F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1)))))
    return F.when(month_ok & (day >= 1) & (day <= last_day), F.make_date(year, month, day))


def repaired_amount(sales: str | Column, qty: str | Column, price: str | Column) -> Column:
    """Sales amount repaired to quantity times absolute price.

    A null or non-positive amount becomes ``qty * abs(price)`` (null if either is
    null); an amount that differs from that product, when both are present, becomes
    the product; otherwise the amount stays.  Arithmetic is done in 64 bits.
    """
    s, q, p = _col(sales), _col(qty), _col(price)
    product = q.cast("long") * F.abs(p.cast("long"))
    return (
        F.when(s.isNull() | (s <= 0), product)
        .when(q.isNotNull() & p.isNotNull() & (s.cast("long") != product), product)
        .otherwise(s.cast("long"))
        .try_cast("int")
    )


def derived_price(sales: str | Column, qty: str | Column, price: str | Column) -> Column:
    """Unit price repaired from the raw amount.

    A null or non-positive price becomes the raw amount divided by quantity,
    truncated toward zero (null when quantity is 0 or null or the amount is null).
    """
    s, q, p = _col(sales), _col(qty), _col(price)
    return F.when(p.isNull() | (p <= 0), int_div(s, q).try_cast("int")).otherwise(p)


def int_div(a: str | Column, b: str | Column) -> Column:
    """Integer division truncated toward zero, in 64 bits; null when ``b`` is 0 or either side is null."""
    x, y = _col(a).cast("long"), _col(b).cast("long")
    safe = F.when(y != 0, y)
    return ((x - x % safe) / safe).cast("long")


def month_gap(later: str | Column, earlier: str | Column) -> Column:
    """Calendar-month boundaries crossed: ``12 * (year diff) + (month diff)``."""
    a, b = _col(later), _col(earlier)
    return (F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))


def completed_years(birth: str | Column, as_of) -> Column:
    """Whole years completed from ``birth`` to ``as_of``."""
    b = _col(birth)
    ref = F.lit(as_of)
    years = F.year(ref) - F.year(b)
    before_birthday = (F.month(ref) < F.month(b)) | ((F.month(ref) == F.month(b)) & (F.dayofmonth(ref) < F.dayofmonth(b)))
    return F.when(b.isNull(), F.lit(None).cast("int")).otherwise((years - F.when(before_birthday, 1).otherwise(0)).cast("int"))


def age_group(age: str | Column) -> Column:
    """Decade label of an age, such as ``'30-39'``; ``'n/a'`` when the age is null."""
    a = _col(age)
    lo = F.floor(a / 10) * 10
    return F.when(a.isNull(), F.lit(NOT_AVAILABLE)).otherwise(
        F.concat(lo.cast("long").cast("string"), F.lit("-"), (lo + 9).cast("long").cast("string"))
    )
