"""Column expressions shared by every operator.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Direction labels of the dashboard and the annual report: rise, fall, unchanged.
RISE = "Αύξηση"
FALL = "Μείωση"
UNCHANGED = "Αμετάβλητη"

# A day-first date: one or two digit day and month, four digit year.
_DAY_FIRST = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
# A snapshot file name: data_D_M_YYYY.csv with one or two digit day and month.
_SNAPSHOT_NAME = r"^data_([0-9]{1,2})_([0-9]{1,2})_([0-9]{4})\.csv$"
# Unicode white space (the White_Space property): tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space.
UNICODE_SPACE = ("\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
                 "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                 "\u2028\u2029\u202f\u205f\u3000")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(s: str | Column) -> Column:
    """Parse `d-M-yyyy` text (leading zeros optional) to a date; null if unreadable.

    Only real calendar dates pass: `31-02-2024`, ISO text, empty text and
    free text all give null instead of raising.
    """
    s = _col(s)
    return F.when(s.rlike(_DAY_FIRST), F.try_to_date(s, "d-M-yyyy"))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def format_date(d: str | Column) -> Column:
    """ISO text (yyyy-MM-dd) of a date."""
    return F.date_format(_col(d), "yyyy-MM-dd")


def strip_unicode(s: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; Spark's trim only removes spaces."""
    return F.btrim(_col(s), F.lit(UNICODE_SPACE))


def leaf_category(path: str | Column) -> Column:
    """The text after the last comma of a category path, stripped; null if empty."""
    leaf = strip_unicode(F.substring_index(_col(path), ",", -1))
    return F.when(leaf != "", leaf)


def week_start(d: str | Column) -> Column:
    """Monday of the date's ISO week."""
    return F.date_trunc("week", _col(d)).cast("date")


def iso_week_label(d: str | Column) -> Column:
    """ISO week-year, `-W` and the two-digit ISO week: 2024-12-30 gives 2025-W01."""
    d = _col(d)
    return F.concat(
        F.extract(F.lit("YEAROFWEEK"), d).cast("string"),
        F.lit("-W"),
        F.lpad(F.weekofyear(d).cast("string"), 2, "0"),
    )


def prior_year_label(label: str | Column) -> Column:
    """Same ISO week number, week-year minus one (label arithmetic, not 52 weeks)."""
    label = _col(label)
    year = F.split(label, "-W").getItem(0).cast("int")
    week = F.split(label, "-W").getItem(1)
    return F.concat((year - 1).cast("string"), F.lit("-W"), week)


def month_ordinal(d: str | Column) -> Column:
    """Months since 1970-01, so skipped months keep their spacing on a trend line."""
    d = _col(d)
    return ((F.year(d) - 1970) * 12 + F.month(d) - 1).cast("int")


def snapshot_date(file_name: str | Column) -> Column:
    """Date written in a `data_D_M_YYYY.csv` file name; null for any other name."""
    f = _col(file_name)
    day = F.regexp_extract(f, _SNAPSHOT_NAME, 1)
    month = F.regexp_extract(f, _SNAPSHOT_NAME, 2)
    year = F.regexp_extract(f, _SNAPSHOT_NAME, 3)
    text = F.concat_ws("-", day, month, year)
    return F.when(f.rlike(_SNAPSHOT_NAME), F.try_to_date(text, "d-M-yyyy"))


def pct_change(new: str | Column, old: str | Column) -> Column:
    """`(new - old) / old * 100`; null when either is null or `old` is 0."""
    new, old = _col(new), _col(old)
    return F.try_divide(new - old, F.when(old != 0, old)) * 100


def direction(pct: str | Column, null_as: str | None = None) -> Column:
    """Sign of a change as a label; null maps to `null_as`."""
    pct = _col(pct)
    label = (F.when(pct > 0, F.lit(RISE))
             .when(pct < 0, F.lit(FALL))
             .when(pct == 0, F.lit(UNCHANGED)))
    if null_as is not None:
        label = F.coalesce(label, F.lit(null_as))
    return label


def round_exact(x: str | Column, digits: int) -> Column:
    """Correct rounding of the exact binary value, halves to even (Python's `round`).

    Java's decimal formatting rounds the double's exact value half-even, so a
    median of 2.675 (stored as 2.67499...) becomes 2.67 where Spark's `round`
    gives 2.68. Adding 0.0 clears a negative zero.
    """
    x = _col(x)
    pattern = "0." + "0" * digits if digits > 0 else "0"
    return F.call_function("format_number", x, F.lit(pattern)).cast("double") + F.lit(0.0)


def round_scaled(x: str | Column, digits: int) -> Column:
    """Round `x * 10^n` to the nearest integer, halves to even, then divide (NumPy style)."""
    x = _col(x)
    scale = float(10 ** digits)
    return F.rint(x * scale) / scale + F.lit(0.0)


def nan_to_null(x: str | Column) -> Column:
    """Turn NaN (for example from `pow` of a negative base) into null."""
    x = _col(x)
    return F.when(~F.isnan(x), x)


def exact_mean(x: str | Column) -> Column:
    """Arithmetic mean from an exact decimal sum and one final division.

    A double sum depends on the order rows arrive in, so ranks built on a
    mean could change with partitioning; the decimal sum does not.
    """
    x = _col(x)
    return F.sum(x.cast("decimal(30,12)")).cast("double") / F.count(x)
