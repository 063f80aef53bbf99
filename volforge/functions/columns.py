"""Column expressions that clean and type raw quote text.

Every helper returns a built-in Spark ``Column`` expression, so all cleaning
runs inside whole-stage code generation; nothing here evaluates Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from volforge.functions.ladder import HIST_TYPE, LADDER_LABELS, STRIKE_LADDER

# The characters trimmed from cell text as white space: ASCII controls, space, NEL,
# no-break space and the Unicode space separators.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
ZERO_WIDTH_SPACE = "\u200b"

# A finite decimal number: optional sign, digits, optional fraction and exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# The accepted date layouts, as anchored patterns with their capture groups.
ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
ISO_DATETIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
SLASH_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
COMPACT_DATE = r"^([0-9]{4})([0-9]{2})([0-9]{2})$"

# Day number of 1970-01-01 when 0001-01-01 is day 1 (proleptic Gregorian).
_EPOCH_ORDINAL = 719163


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def computed_once(**values: Column) -> Column:
    """Columns of these names for ``select``, each computed once per row, however often later steps use them.

    A value that only stands in a projection is computed again in every filter that the optimizer pushes below it. A
    generator that makes one row from each stops that.
    """
    return F.inline(F.array(F.struct(*[value.alias(name) for name, value in values.items()])))


def utrim(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (``trim`` only strips spaces).

    Most cells begin and end with a visible ASCII character, '!' to '~', and need
    no trimming. Two comparisons find them, and only other text goes through
    ``btrim`` with the white-space set.
    """
    c = _col(c)
    bare = c.between("!", "~") & F.right(c, F.lit(1)).between("!", "~")
    return F.when(bare, c).otherwise(F.btrim(c, F.lit(WHITESPACE_CHARS)))


def utrim_or_null(c: Column | str) -> Column:
    """Trimmed text, with an empty result turned into null."""
    t = utrim(c)
    return F.when(t != "", t)


def clean_name(c: Column | str) -> Column:
    """Header-name cleanup: drop every U+200B, then trim."""
    return utrim(F.replace(_col(c), F.lit(ZERO_WIDTH_SPACE), F.lit("")))


def clean_header(c: Column | str) -> Column:
    """Clean each name of a header array, keeping order, case and repeats."""
    return F.transform(_col(c), lambda x: clean_name(x))


def trim_header(c: Column | str) -> Column:
    """Trim each name of a header array but keep U+200B."""
    return F.transform(_col(c), lambda x: utrim(x))


def norm_key(c: Column | str) -> Column:
    """Trimmed, upper-cased label (Type, Call/Put)."""
    return F.upper(utrim(c))


def parse_number(t: Column) -> Column:
    """Already-trimmed text as a double when it is a decimal number, else null (may be infinite)."""
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def finite(v: Column) -> Column:
    """The value when finite, else null."""
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def parse_mid(c: Column | str) -> Column:
    """Quote text as a finite double, else null. Zero and negatives stay."""
    return finite(parse_number(utrim(c)))


def _int_at(s: Column, pos: int, length: int) -> Column:
    return F.substring(s, pos, length).try_cast("int")


MONTH_NAMES = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

#: The date layouts that cells are read by, in this order; 'd/M/yyyy' can stand in for 'M/d/yyyy'.
DATE_LAYOUTS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "M/d/yyyy", "yyyyMMdd")


def _date_readings(s: Column) -> dict[str, tuple[str, Column]]:
    """For each known layout its pattern and the timestamp that text in that layout stands for, null if there is none."""

    # A cast reads a date faster than its parts are put together as numbers.
    def day(y, m, d):
        return F.concat_ws("-", y, m, d).try_cast("timestamp_ntz")

    parts = [_int_at(s, pos, length) for pos, length in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2))]
    # Only this takes a second of 60, as the next minute.
    leap = F.try_make_timestamp_ntz(*parts, _int_at(s, 18, 2).cast("decimal(16,6)"))
    first, second, year = F.substring_index(s, "/", 1), F.substring_index(F.substring_index(s, "/", 2), "/", -1), F.right(s, F.lit(4))
    return {
        "yyyy-MM-dd": (ISO_DATE, s.try_cast("timestamp_ntz")),
        "yyyy-MM-dd HH:mm:ss": (ISO_DATETIME, F.coalesce(s.try_cast("timestamp_ntz"), leap)),
        "M/d/yyyy": (SLASH_DATE, day(year, first, second)),
        "d/M/yyyy": (SLASH_DATE, day(year, second, first)),
        "yyyyMMdd": (COMPACT_DATE, day(F.substring(s, 1, 4), F.substring(s, 5, 2), F.substring(s, 7, 2))),
    }


def parse_trimmed_date(s: Column, layouts: Sequence[str] = DATE_LAYOUTS) -> Column:
    """``parse_date`` of text that is already trimmed."""
    readings = _date_readings(s)
    unknown = [layout for layout in layouts if layout not in readings]
    if unknown or not layouts:
        raise ValueError(f"date layouts must be some of {list(readings)}, not {list(layouts)}")
    return F.coalesce(*[F.when(s.rlike(pattern), read) for pattern, read in (readings[layout] for layout in layouts)])


def parse_date(c: Column | str, layouts: Sequence[str] = DATE_LAYOUTS) -> Column:
    """Parse a date by the first of the ``layouts`` that gives a real date.

    The result is a ``timestamp_ntz``; impossible dates and other text give null.
    Each layout is recognised by an anchored pattern, and the result never
    depends on the session time zone or parser policy.
    """
    return parse_trimmed_date(utrim(c), layouts)


def parse_contract_month(t: Column) -> Column:
    """First day of an already-trimmed contract month, 'yyyy-MM' or 'Mar-24' (any case, years from 2000 on), else null."""
    name, year = F.lower(F.left(t, F.lit(3))), F.right(t, F.lit(2))
    number = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), name)
    named = F.when(t.rlike(r"^[A-Za-z]{3}-[0-9]{2}$") & (number > 0), F.concat(F.lit("20"), year, F.lit("-"), F.lpad(number.cast("string"), 2, "0")))
    text = F.when(t.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$"), t).otherwise(named)
    return F.make_date(F.left(text, F.lit(4)).cast("int"), F.right(text, F.lit(2)).cast("int"), F.lit(1))


def ladder_map() -> Column:
    """Literal map from strike label to dollar offset, built as one expression."""
    pairs = ", ".join(f"'{label}', CAST({offset!r} AS DOUBLE)" for label, offset in STRIKE_LADDER)
    return F.expr(f"map({pairs})")


def strike_to_moneyness(c: Column | str) -> Column:
    """Exact lookup of a normalised Type label in the ladder; other labels give null."""
    return F.try_element_at(ladder_map(), _col(c))


def is_unmapped_type(norm_type: Column | str) -> Column:
    """Non-empty normalised Type that is neither HIST nor a ladder label."""
    t = _col(norm_type)
    return t.isNotNull() & (t != "") & (t != HIST_TYPE) & ~t.isin(*LADDER_LABELS)


def parse_moneyness_label(c: Column | str) -> Column:
    """Read a moneyness column label: 'ATM + $x' -> x, 'ATM - $x' -> -x, 'ATM' -> 0.

    Plain numbers are accepted as they are; other text gives null.
    """
    t = F.replace(F.replace(_col(c), F.lit("ATM + $"), F.lit("")), F.lit("ATM - $"), F.lit("-"))
    t = F.when(t == "ATM", F.lit("0")).otherwise(t)
    return F.when(utrim(t).rlike(NUMBER_PATTERN), utrim(t).try_cast("double"))


def date_ordinal(c: Column | str) -> Column:
    """Proleptic Gregorian day number of a date or timestamp, 0001-01-01 = 1."""
    return (F.unix_date(F.to_date(_col(c))) + F.lit(_EPOCH_ORDINAL)).cast("int")


def year_text(c: Column | str) -> Column:
    """'yyyy' of a date or timestamp (null stays null)."""
    return F.lpad(F.year(_col(c)).cast("string"), 4, "0")


def month_text(c: Column | str) -> Column:
    """'MM' of a date or timestamp."""
    return F.lpad(F.month(_col(c)).cast("string"), 2, "0")


def year_month_text(c: Column | str) -> Column:
    """'yyyy-MM' of a date or timestamp."""
    return F.concat(year_text(c), F.lit("-"), month_text(c))


def base_name(path: Column | str) -> Column:
    """Text after the last '/' of a path."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def is_csv_name(name: Column | str, any_case: bool = False) -> Column:
    """Base name ends in '.csv' (exactly, or in any case)."""
    n = _col(name)
    return (F.lower(n) if any_case else n).endswith(".csv")


def year_date_in_name(name: Column | str, year: str | int) -> tuple[Column, Column]:
    """First '{year}MMDD' in a file name: (the 8-digit match or null, its date or null)."""
    pattern = rf"({int(year):04d}[0-9]{{4}})"
    n = _col(name)
    hit = F.regexp_extract(n, pattern, 1)
    hit = F.when(hit != "", hit)
    day = F.try_make_timestamp_ntz(
        F.substring(hit, 1, 4).try_cast("int"),
        F.substring(hit, 5, 2).try_cast("int"),
        F.substring(hit, 7, 2).try_cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit(0).cast("decimal(16,6)"),
    )
    return hit, day


def surface_name(curve: Column | str, period_kind: Column | str, period: Column | str) -> Column:
    """Export name of a surface: '{curve}_{yyyy-MM}_surface' or '{curve}_{yyyy}_YEARLY_surface'.

    Spaces in the curve become underscores.
    """
    c = F.replace(_col(curve), F.lit(" "), F.lit("_"))
    return F.when(
        _col(period_kind) == "year", F.concat_ws("_", c, _col(period), F.lit("YEARLY_surface"))
    ).otherwise(F.concat_ws("_", c, _col(period), F.lit("surface")))


def series_report_name(label: Column | str, curve: Column | str) -> Column:
    """Export name of a series report: '{label}_{curve}_combined_time_series'."""
    return F.concat(_col(label), F.lit("_"), _col(curve), F.lit("_combined_time_series"))


def contract_label(c: Column | str, is_date: bool = False) -> Column:
    """Label of a contract-month value: 'yyyy-MM' for a date, the text itself otherwise, 'Unknown' for null."""
    c = _col(c)
    text = year_month_text(c) if is_date else c
    return F.coalesce(text, F.lit("Unknown"))
