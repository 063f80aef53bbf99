"""Views of all catalog curves side by side: surfaces by catalog name, term structure, filled surfaces, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volforge.functions import columns as C

#: Distance between two levels of the moneyness ladder, in dollars.
LEVEL_STEP = 0.25


def catalog_cells(rows: DataFrame, curves: DataFrame) -> DataFrame:
    """Monthly surface cells of each catalog curve over all spellings of its name, beside those of the exact name."""
    names = curves.select("curve_id", F.col("basis").alias("curve"), F.upper("basis").alias("_key"))
    named = rows.withColumn("_key", F.upper("basis")).join(names, "_key")
    exact = F.col("basis") == F.col("curve")
    cells = named.groupBy("curve_id", "curve", C.year_month_text("date").alias("period"), "date", "moneyness").agg(
        F.avg("mid").alias("vol"),
        F.count("*").alias("quotes"),
        F.avg(F.when(exact, F.col("mid"))).alias("exact_vol"),
        F.count_if(exact).alias("exact_quotes"),
    )
    return cells.withColumnRenamed("curve", "basis")


def fill_levels(cells: DataFrame) -> DataFrame:
    """Monthly cells with the levels missing between two quoted ones put on the straight line between them.

    Each cell adds the rows up to the next quoted level of its curve and date, so no grid is joined.
    """
    levels = Window.partitionBy("basis", "date").orderBy("moneyness")
    ahead = cells.select(
        "basis", "period", "date", "moneyness", "vol",
        F.lead("moneyness").over(levels).alias("next_level"), F.lead("vol").over(levels).alias("next_vol"),
    )
    width = F.coalesce(F.round((F.col("next_level") - F.col("moneyness")) / LEVEL_STEP).cast("int"), F.lit(1))
    rows = ahead.withColumn("width", width).withColumn("step", F.explode(F.sequence(F.lit(0), F.col("width") - 1)))
    line = F.col("vol") + (F.col("next_vol") - F.col("vol")) * F.col("step") / F.col("width")
    # Rounding must not carry a value past its neighbours.
    between = F.greatest(F.least("vol", "next_vol"), F.least(line, F.greatest("vol", "next_vol")))
    return rows.select(
        "basis", "period", "date",
        (F.col("moneyness") + F.col("step") * LEVEL_STEP).alias("moneyness"),
        F.when(F.col("step") == 0, F.col("vol")).otherwise(between).alias("vol"),
        (F.col("step") > 0).alias("filled"),
    )


def term_structure(rows: DataFrame) -> DataFrame:
    """Mean volatility by curve (any case), date and months to delivery, with the spread to the nearest contract.

    Quotes without a curve name or a readable contract month drop.
    """
    dated = rows.where("basis <> ''").select(
        F.upper("basis").alias("basis"), "date", "mid", C.computed_once(contract=C.parse_contract_month(F.col("contract_month")))
    ).where("contract IS NOT NULL")
    tenor = (F.year("contract") - F.year("date")) * 12 + F.month("contract") - F.month("date")
    points = dated.groupBy("basis", "date", tenor.alias("tenor"), C.year_month_text("contract").alias("contract_month")).agg(
        F.avg("mid").alias("vol"), F.count("*").alias("quotes")
    )
    front = F.first("vol").over(Window.partitionBy("basis", "date").orderBy("tenor"))
    return points.withColumn("front_spread", F.col("vol") - front)


def latest_known(levels: DataFrame, known: DataFrame) -> DataFrame:
    """Each ``implied`` level with the latest ``ewma`` level of its curve on or before that day, and their difference.

    Both frames hold one row per basis and date. They are sorted together once, so no range of days is joined.
    """
    both = levels.join(known, ["basis", "date"], "full")
    past = Window.partitionBy("basis").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    point = F.when(F.col("ewma").isNotNull(), F.struct(F.col("date").alias("day"), F.col("ewma").alias("level")))
    carried = both.withColumn("last", F.last(point, ignorenulls=True).over(past)).where("implied IS NOT NULL")
    return carried.select(
        "basis", "date", "implied", F.col("last.day").alias("ewma_date"), F.col("last.level").alias("ewma"),
        (F.col("implied") - F.col("last.level")).alias("spread"),
    )


def quote_gaps(days: DataFrame, curves: DataFrame) -> DataFrame:
    """Runs of archive days on which a curve has no quote, from the day it was listed.

    ``days`` holds the distinct ``curve_id`` and ``day`` with a quote; its days of all curves are the archive days. They
    are numbered in one sort, which the calendar bounds. A gap lies between two of a curve's own days whose numbers are
    not successive; its listing and the end of the archive count as own days.
    """
    marks = days.select("day", F.lit(None).cast("long").alias("curve_id")).distinct()
    listed = curves.select(F.col("listed_on").alias("day"), "curve_id")
    order = Window.orderBy(F.col("day"), F.col("curve_id").desc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = marks.unionByName(listed).select(
        "day", "curve_id",
        F.count_if(F.col("curve_id").isNull()).over(before).alias("number"),
        F.count_if(F.col("curve_id").isNull()).over(Window.partitionBy()).alias("total"),
    )
    archive_days = numbered.where("curve_id IS NULL").select("day", "number")
    bounds = numbered.where("curve_id IS NOT NULL").select("curve_id", F.inline(F.array(F.struct("number", "total"), F.struct((F.col("total") + 1).alias("number"), "total"))))
    own = days.join(curves.select("curve_id", "listed_on"), "curve_id").where("day >= listed_on").join(archive_days, "day")
    stops = own.select("curve_id", "number", F.lit(None).cast("long").alias("total")).unionByName(bounds)
    per_curve = Window.partitionBy("curve_id").orderBy("number")
    gaps = stops.select(
        "curve_id", (F.lag("number").over(per_curve) + 1).alias("first"), (F.col("number") - 1).alias("last"),
        (F.col("number") == F.col("total") + 1).alias("at_end"),
    ).where("last >= first")
    first = archive_days.select(F.col("number").alias("first"), F.col("day").alias("first_day"))
    last = archive_days.select(F.col("number").alias("last"), F.col("day").alias("last_day"))
    return gaps.join(first, "first").join(last, "last").join(curves.select("curve_id", "basis"), "curve_id").select(
        "curve_id", "basis", "first_day", "last_day", (F.col("last") - F.col("first") + 1).alias("days"),
        F.coalesce("at_end", F.lit(False)).alias("still_open"),
    )
