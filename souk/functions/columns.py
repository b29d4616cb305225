"""Column expressions for text, money, dates and percentages.

Money is summed as ``decimal(18,4)`` so totals do not depend on the order in which a
distributed sum adds its doubles; results go back to ``double``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"


def wall_time(value: dt.datetime) -> Column:
    """``value`` as a timestamp without time zone, whatever zone the machine is in."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: str | Column) -> Column:
    """Strip leading and trailing U+0020 spaces (tabs stay), then upper-case in full Unicode."""
    return F.upper(F.trim(_col(c)))


def exact_sum(c: str | Column) -> Column:
    """Sum of a money column, exact to 4 places, as double; NULLs skipped, NULL if none."""
    return F.sum(_col(c).cast(MONEY)).cast("double")


def round_money(c: str | Column, scale: int = 2) -> Column:
    """A money value taken to 4 places, then rounded half away from zero."""
    return F.round(_col(c).cast(MONEY), scale).cast("double")


def round_money_sum(c: str | Column, scale: int = 2) -> Column:
    """Exact 4-place sum rounded half away from zero, as double."""
    return F.round(F.sum(_col(c).cast(MONEY)), scale).cast("double")


def round_half_up(c: str | Column, scale: int = 2) -> Column:
    """Round a double half away from zero (Spark rounds the shortest decimal form)."""
    return F.round(_col(c), scale)


def percent_text(part: str | Column, whole: str | Column) -> Column:
    """(part / whole) * 100 as text with two decimals; NULL when ``whole`` is 0.

    Divides first, then multiplies, and formats with correct rounding of the double.
    """
    return F.format_number(F.try_divide(_col(part), _col(whole)) * F.lit(100), 2)


def days_between(end: str | Column, start: str | Column) -> Column:
    """Signed calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def pack_ids(df: DataFrame) -> DataFrame:
    """``df`` with its text ids as bytes, for joins and groups that move many rows.

    Lower-case hexadecimal digits, which no fast codec shortens, take half their length. Any other
    text keeps its bytes; the first byte tells which it is. So equal ids stay equal and different
    ones different, but their order changes. :func:`unpack_ids` gives the texts back."""

    def packed(c: str) -> Column:
        digits = F.unhex(c)
        short = F.lower(F.hex(digits)) == F.col(c)
        return F.when(short, F.concat(F.lit(b"\x00"), digits)).otherwise(F.concat(F.lit(b"\x01"), F.col(c).cast("binary")))

    return df.withColumns({c: packed(c) for c, kind in df.dtypes if c.endswith("_id") and kind == "string"})


def id_text(c: str) -> Column:
    """The text of an id column that :func:`pack_ids` made into bytes."""
    rest = F.expr(f"substring(`{c}`, 2)")
    return F.when(F.expr(f"substring(`{c}`, 1, 1)") == F.lit(b"\x00"), F.lower(F.hex(rest))).otherwise(rest.cast("string"))


def unpack_ids(df: DataFrame) -> DataFrame:
    """The text ids that :func:`pack_ids` made into bytes."""
    return df.withColumns({c: id_text(c) for c, kind in df.dtypes if c.endswith("_id") and kind == "binary"})
