"""Extracts: the quotes of chosen curves, strikes, sides and periods.

Three extract flavours exist, and they deliberately read files differently:

* strike extract: '.csv' files whose trimmed header (U+200B kept) has Basis,
  Type and Curve_Date; dated by Curve_Date; mid left unvalidated.
* general extract: '.csv' files whose cleaned header has Basis, Type and
  Curve_Date; optional type/side filters and an inclusive date range.
* EWMA extract: '.csv' files named with '{year}MMDD'; every line is dated by
  that file-name date; HIST/EWMA lines only.

All three run for many curves (and years) in one pass; a curve list given as a
DataFrame (the catalog) is joined, a short Python list becomes an ``isin``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volforge.functions import columns as C
from volforge.functions.ladder import DEFAULT_STRIKES, EWMA_SIDE, HIST_TYPE
from volforge.sources.archive import year_dated_files

EXTRACT_COLUMNS = (
    "file_id",
    "basis",
    "type",
    "call_put",
    "mid",
    "curve_date",
    "contract_month",
    "date",
    "year",
    "month",
)

CurveSpec = Sequence[str] | DataFrame | None


def _norm_year(year) -> str | None:
    return None if year is None else f"{int(str(year).strip()):04d}"


def _norm_month(month) -> str | None:
    """'3', ' 07' and '03' all become '03'; None stays None."""
    if month is None:
        return None
    return f"{int(str(month).strip()):02d}"


def _match_curves(df: DataFrame, curves: CurveSpec, key: Column) -> DataFrame:
    """Keep rows whose ``key`` (already upper-cased) is one of the curves, ignoring case."""
    if curves is None:
        return df
    if isinstance(curves, DataFrame):
        # The catalog holds one row per curve (a fixed, small list), so it is broadcast.
        names = curves.select(F.upper(F.col("basis")).alias("_curve")).distinct()
        return df.join(F.broadcast(names), key == F.col("_curve"), "left_semi")
    return df.where(key.isin([c.upper() for c in curves]))


def _files(quotes: DataFrame, facts: DataFrame, condition: str) -> DataFrame:
    """Quote lines of listed files that satisfy a file-level condition."""
    return quotes.join(facts.where(condition).select("file_id"), "file_id", "left_semi")


def _dated(rows: DataFrame) -> DataFrame:
    """Quote lines whose Curve_Date is a date, parsed once."""
    columns = ["file_id", "basis", "type", "call_put", "mid", "contract_month"]
    trimmed = rows.select(*columns, C.computed_once(day=C.utrim("curve_date")))
    return trimmed.select(*columns, C.computed_once(curve_date=C.parse_trimmed_date(F.col("day")))).where("curve_date IS NOT NULL")


def strike_candidates(quotes: DataFrame, facts: DataFrame) -> DataFrame:
    """Normalised lines of strike-extract files with a parseable Curve_Date."""
    rows = _files(quotes, facts, "csv AND strict_required")
    typed = _dated(rows).select(
        "file_id",
        C.utrim("basis").alias("basis"),
        C.norm_key("type").alias("type"),
        "call_put",
        "mid",
        "curve_date",
        "contract_month",
    )
    return typed.select(
        *typed.columns,
        F.col("curve_date").alias("date"),
        C.year_text("curve_date").alias("year"),
        C.month_text("curve_date").alias("month"),
    )


def strike_extract(
    quotes: DataFrame,
    facts: DataFrame,
    curves: CurveSpec,
    year=None,
    month=None,
    strikes: Iterable[str] = DEFAULT_STRIKES,
) -> DataFrame:
    """Strike extract for chosen curves, strikes, one year (or all) and an optional month."""
    df = strike_candidates(quotes, facts)
    df = _match_curves(df, curves, F.upper("basis"))
    df = df.where(F.col("type").isin([s.strip().upper() for s in strikes]))
    if year is not None:
        df = df.where(F.col("year") == _norm_year(year))
    if month is not None:
        df = df.where(F.col("month") == _norm_month(month))
    return df.select(*EXTRACT_COLUMNS)


def quote_extract(
    quotes: DataFrame,
    facts: DataFrame,
    curves: CurveSpec,
    year=None,
    type_=None,
    call_put=None,
    month=None,
    start=None,
    end=None,
) -> DataFrame:
    """General extract: curves, optional type and side, a year or an inclusive range.

    The range applies only when both bounds are given; then it replaces the year.
    The end bound is midnight of its day, so later times that day are excluded.
    """
    rows = _files(quotes, facts, "csv AND clean_required")
    df = _dated(rows).select(
        "file_id",
        C.utrim("basis").alias("basis"),
        C.norm_key("type").alias("type"),
        C.norm_key("call_put").alias("call_put"),
        "mid",
        "curve_date",
        "contract_month",
    )
    df = _match_curves(df, curves, F.upper("basis"))
    if type_ is not None:
        df = df.where(F.col("type") == type_.strip().upper())
    if call_put is not None:
        df = df.where(F.col("call_put") == call_put.strip().upper())
    if start is not None and end is not None:
        lo = F.lit(str(start)).cast("timestamp_ntz")
        hi = F.lit(str(end)).cast("timestamp_ntz")
        df = df.where(F.col("curve_date").between(lo, hi))
    elif year is not None:
        df = df.where(C.year_text("curve_date") == _norm_year(year))
    if month is not None:
        df = df.where(C.month_text("curve_date") == _norm_month(month))
    return df.select(
        *df.columns,
        F.col("curve_date").alias("date"),
        C.year_text("curve_date").alias("year"),
        C.month_text("curve_date").alias("month"),
    ).select(*EXTRACT_COLUMNS)


def ewma_extract(
    quotes: DataFrame,
    facts: DataFrame,
    years: Iterable,
    curves: CurveSpec = None,
    with_file_flags: bool = False,
) -> DataFrame:
    """HIST/EWMA lines dated by the '{year}MMDD' in their file name.

    A file counts for a year when its base name ends in '.csv', contains the
    year followed by four digits (the first match must be a real date) and its
    cleaned header has Basis, Type and Call/Put. A file matching several years
    contributes once per year. Curve_Date is ignored and kept as raw text.
    ``with_file_flags`` adds ``has_contract_month`` of the line's file.
    """
    dated = year_dated_files(facts.where("csv AND ewma_required"), [_norm_year(y) for y in years])
    dated = dated.where(F.col("file_date").isNotNull()).select(
        "file_id", "file_date", "has_contract_month"
    )
    rows = quotes.where(
        (C.norm_key("type") == HIST_TYPE) & (C.norm_key("call_put") == EWMA_SIDE)
    ).select(
        "file_id",
        C.utrim("basis").alias("basis"),
        C.norm_key("type").alias("type"),
        C.norm_key("call_put").alias("call_put"),
        "mid",
        "curve_date",
        "contract_month",
    )
    rows = _match_curves(rows, curves, F.upper("basis"))
    joined = rows.join(dated, "file_id")
    out = joined.select(
        *rows.columns,
        F.col("file_date").alias("date"),
        C.year_text("file_date").alias("year"),
        C.month_text("file_date").alias("month"),
        "has_contract_month",
    )
    cols = list(EXTRACT_COLUMNS) + (["has_contract_month"] if with_file_flags else [])
    return out.select(*cols)


def extract_file_counts(facts: DataFrame, extract: DataFrame, condition: str = "csv") -> DataFrame:
    """One row: files found (listed files meeting ``condition``) and files used (with extracted rows)."""
    found = facts.where(condition).select("file_id", F.lit(False).alias("used"))
    used = extract.select("file_id", F.lit(True).alias("used"))
    both = found.unionByName(used)
    return both.agg(
        F.count_if(~F.col("used")).alias("files_found"),
        F.count_distinct(F.when(F.col("used"), F.col("file_id"))).alias("files_used"),
    )


def month_buckets(extract: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The (keys,) year and month buckets an extract fills, with their row counts."""
    return extract.groupBy(*keys, "year", "month").agg(F.count("*").alias("rows"))
