"""The order of month and day in slash dates, found file by file.

A date such as 03/04/2024 does not say whether it means March or April. One file is written by one system, so all its
dates follow one order, and those that are only real in one order decide it. Where none does, the order that puts the
quotes nearer to the date in the file's name is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volforge.functions import columns as C


def slash_date_orders(quotes: DataFrame, files: DataFrame) -> DataFrame:
    """One row per listed file with slash dates in ``curve_date``: how many are real in each order, and which it uses.

    ``date_order`` is 'month_first', 'day_first' or 'unclear'; ``moved`` counts the dates that this order reads
    differently from month first. A file has few different dates, so each is counted first and parsed once.
    """
    texts = quotes.where(F.col("curve_date").contains("/")).groupBy("file_id", "curve_date").agg(F.count("*").alias("n"))
    text = texts.select("file_id", "n", C.computed_once(text=C.utrim("curve_date"))).where(F.col("text").rlike(C.SLASH_DATE))
    named = F.regexp_extract(C.base_name("path"), "[0-9]{8}", 0)
    days = files.select("file_id", F.to_date(C.parse_trimmed_date(named, ["yyyyMMdd"])).alias("file_day"))
    read = text.join(days, "file_id").select(
        "file_id", "n", "file_day",
        C.computed_once(
            month_first=F.to_date(C.parse_trimmed_date(F.col("text"), ["M/d/yyyy"])),
            day_first=F.to_date(C.parse_trimmed_date(F.col("text"), ["d/M/yyyy"])),
        ),
    )

    def real(order):
        return F.sum(F.when(F.col(order).isNotNull(), F.col("n")).otherwise(0))

    def distance(order):
        return F.sum(F.abs(F.datediff(order, "file_day")) * F.col("n"))

    counts = read.groupBy("file_id").agg(
        F.sum("n").alias("dates"), real("month_first").alias("month_first"), real("day_first").alias("day_first"),
        distance("month_first").alias("month_far"), distance("day_first").alias("day_far"),
        F.sum(F.when(~F.col("month_first").eqNullSafe(F.col("day_first")), F.col("n")).otherwise(0)).alias("differ"),
    )
    order = (
        F.when(F.col("month_first") > F.col("day_first"), "month_first")
        .when(F.col("month_first") < F.col("day_first"), "day_first")
        .when(F.col("month_far") < F.col("day_far"), "month_first")
        .when(F.col("month_far") > F.col("day_far"), "day_first")
        .otherwise("unclear")
    )
    found = counts.withColumn("date_order", order)
    moved = F.when(F.col("date_order") == "day_first", F.col("differ")).otherwise(0)
    return found.select("file_id", "dates", "month_first", "day_first", "date_order", moved.alias("moved"))


def month_first_dates(quotes: DataFrame, orders: DataFrame) -> DataFrame:
    """The quote lines with the slash dates of day-first files rewritten month first, as all other jobs read them."""
    day_first = orders.where("date_order = 'day_first'").select("file_id", F.lit(True).alias("_day_first"))
    text = C.utrim("curve_date")
    swapped = F.regexp_replace(text, C.SLASH_DATE, "$2/$1/$3")
    return (
        quotes.join(day_first, "file_id", "left")
        .withColumn("curve_date", F.when(F.col("_day_first"), swapped).otherwise(F.col("curve_date")))
        .select(*quotes.columns)
    )
