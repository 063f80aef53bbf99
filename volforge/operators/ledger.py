"""Monthly surfaces of an archive that stay right while files come, change and go.

Beside its rows the archive keeps the sum and the number of the usable quotes of every file and surface cell. A merge
adds those of the files it brings, and those of the files it replaces stop counting, so a cell is always the mean over
the archive as it is. Only months that a merge touches are summed up again.

The stored surfaces remember the last load they include. A refresh catches up with all later ones, also after an
interrupted run, and switches surfaces and change log together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volforge.functions import columns as C
from volforge.operators.merge import finished, read_archive
from volforge.sinks.snapshots import ResultTables

CELL = ["basis", "period", "date", "moneyness"]
FILE_CELLS = "file_id long, basis string, period string, date timestamp_ntz, moneyness double, total double, quotes long"


def file_cells(rows: DataFrame) -> DataFrame:
    """Sum and number of the mids of each file and cell, sorted by month so that a month is found without reading the rest."""
    cells = rows.groupBy("file_id", "basis", "date", "moneyness").agg(F.sum("mid").alias("total"), F.count("*").alias("quotes"))
    # The month is read once per cell, not per quote; rows in order of their date are in order of their month.
    return cells.sortWithinPartitions("date").select("file_id", "basis", C.year_month_text("date").alias("period"), "date", "moneyness", "total", "quotes")


def archive_cells(spark: SparkSession, archive: str) -> DataFrame:
    """All monthly cells of the archive as it is: mean mid and number of quotes."""
    cells = read_archive(spark, archive, "cells", FILE_CELLS).groupBy(*CELL)
    return cells.agg((F.sum("total") / F.sum("quotes")).alias("vol"), F.sum("quotes").alias("quotes"))


def refresh_surfaces(spark: SparkSession, archive: str, tables: ResultTables, change: str | None = None) -> None:
    """Bring the table ``surfaces`` up to date with the archive, a partition per month.

    With ``change``, every cell whose quotes came or went since the last refresh is added to the table ``changes`` under
    that name, as it was and as it is. Cells and months that lost their last quote disappear from the surfaces.
    """
    last = spark.read.parquet(f"{archive}/loads").agg(F.max("load")).first()[0]
    known = tables.tables.get("surfaces")
    if known is None:
        tables.replace("surfaces", archive_cells(spark, archive), ["period"], lambda values: True, last)
        tables.publish()
        return
    if known.mark == last:
        return
    # Periods are bounded by the calendar, so the touched ones fit in the driver.
    stored, later = finished(spark, archive, "cells", FILE_CELLS), F.col("load") > known.mark
    gone = finished(spark, archive, "files").where(later & F.col("replaces").isNotNull()).select("file_id", F.col("replaces").alias("load"))
    touched = stored.where(later).select(*CELL).unionByName(stored.join(gone, ["file_id", "load"], "left_semi").select(*CELL)).distinct()
    periods = [r["period"] for r in touched.select("period").distinct().collect()]
    within = lambda values: values[0] in periods
    old = tables.read("surfaces", within)
    new = tables.replace("surfaces", archive_cells(spark, archive).where(F.col("period").isin(periods)), ["period"], within, last)
    if change is not None:
        was = old.select(*CELL, F.struct("vol", "quotes").alias("was"))
        now = new.select(*CELL, F.struct("vol", "quotes").alias("now"))
        same = lambda a, b: [a[c].eqNullSafe(b[c]) for c in CELL]
        both = touched.join(was, same(touched, was), "left").drop(*[was[c] for c in CELL])
        both = both.join(now, same(both, now), "left").drop(*[now[c] for c in CELL])
        values = [F.col("was.vol").alias("old_vol"), F.coalesce("was.quotes", F.lit(0)).alias("old_quotes"), F.col("now.vol").alias("vol"), F.coalesce("now.quotes", F.lit(0)).alias("quotes")]
        tables.replace("changes", both.select(F.lit(change).alias("change"), *CELL, *values), ["change"], lambda values: values[0] == change)
    tables.publish()
