"""Raw quote lines -> typed, normalised quotes, the shared input of every analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volforge.functions import columns as C
from volforge.functions.ladder import LADDER_LABELS


def clean_quotes(quotes: DataFrame, facts: DataFrame, date_layouts: Sequence[str] = C.DATE_LAYOUTS) -> DataFrame:
    """Type and normalise every quote line; repeated lines stay.

    basis is trimmed with case kept; type and call_put are trimmed and
    upper-cased; mid is a finite double or null; curve_date is parsed; date is
    the line's own ``date`` cell when its file's cleaned header has that column,
    else curve_date (the choice is per file, never per row); year/month are
    'yyyy'/'MM' of date; moneyness is the ladder offset of type.
    Lines of files missing from the listing keep curve_date as their date.
    """
    flags = facts.select("file_id", "has_date")
    q = quotes.join(flags, "file_id", "left")
    has_date = F.coalesce(F.col("has_date"), F.lit(False))
    trimmed = q.select(
        "file_id",
        has_date.alias("has_date"),
        C.computed_once(
            basis=C.utrim("basis"),
            type=C.norm_key("type"),
            call_put=C.norm_key("call_put"),
            mid_text=C.utrim("mid"),
            curve_day=C.utrim("curve_date"),
            own_day=F.when(has_date, C.utrim("date")),
            contract_month=C.utrim_or_null("contract_month"),
        ),
    )
    parsed = trimmed.select(
        "file_id",
        "has_date",
        "basis",
        "type",
        "call_put",
        C.computed_once(
            number=C.parse_number(F.col("mid_text")),
            curve_date=C.parse_trimmed_date(F.col("curve_day"), date_layouts),
            own_date=C.parse_trimmed_date(F.col("own_day"), date_layouts),
        ),
        "contract_month",
    )
    dated = parsed.select(
        "file_id",
        "basis",
        "type",
        "call_put",
        C.finite(F.col("number")).alias("mid"),
        "curve_date",
        F.when(F.col("has_date"), F.col("own_date")).otherwise(F.col("curve_date")).alias("date"),
        "contract_month",
    )
    return dated.select(
        "file_id",
        "basis",
        "type",
        "call_put",
        "mid",
        "curve_date",
        "date",
        C.year_text("date").alias("year"),
        C.month_text("date").alias("month"),
        C.strike_to_moneyness("type").alias("moneyness"),
        "contract_month",
    )


def surface_quotes(quotes: DataFrame, facts: DataFrame, date_layouts: Sequence[str] = C.DATE_LAYOUTS) -> DataFrame:
    """Quotes of listed '.csv' files that can sit on a surface: with a date, a moneyness level and a mid.

    The columns are as ``clean_quotes`` makes them. One join serves the file test and the choice of the date column, the
    cheap tests come first, and each value is parsed once.
    """
    rows = quotes.join(facts.where("csv").select("file_id", "has_date"), "file_id")
    columns = ["file_id", "basis", "call_put", "contract_month"]
    day = F.when(F.col("has_date"), F.col("date")).otherwise(F.col("curve_date"))
    trimmed = rows.select(*columns, C.computed_once(type=C.norm_key("type"), mid=C.utrim("mid"), day=C.utrim(day))).where(F.col("type").isin(*LADDER_LABELS))
    parsed = trimmed.select(*columns, "type", C.computed_once(number=C.parse_number(F.col("mid")), date=C.parse_trimmed_date(F.col("day"), date_layouts)))
    usable = parsed.select(*columns, "date", C.strike_to_moneyness("type").alias("moneyness"), C.finite(F.col("number")).alias("mid")).where("date IS NOT NULL AND mid IS NOT NULL")
    return usable.select(
        "file_id", C.utrim("basis").alias("basis"), C.norm_key("call_put").alias("call_put"), "mid", "date", "moneyness", C.utrim_or_null("contract_month").alias("contract_month")
    )


def usable_quotes(clean: DataFrame) -> DataFrame:
    """Cleaned quotes with a numeric mid and a date."""
    return clean.where(F.col("mid").isNotNull() & F.col("date").isNotNull())
