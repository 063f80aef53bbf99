"""Writers and readers of the partitioned result tables.

Every writer clusters rows by the partition columns with a ``rebalance`` hint
before writing: adaptive execution then sends each partition value to few
tasks (few files per folder) and still splits a hot curve across several
tasks instead of funnelling it into one. Overwrites are dynamic, so a rerun
replaces only the partitions it writes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from volforge.operators.extract import extract_file_counts
from volforge.operators.series import report_sheets
from volforge.sinks.snapshots import Chosen, ResultTables, Values, everything


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    fmt: str = "parquet",
    compression: str | None = None,
    bounded: bool = False,
) -> str:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions present.

    Raw rows are clustered with a ``rebalance`` hint, so adaptive execution can
    split a hot partition value over several tasks. ``bounded`` tables (one
    partition value holds at most a calendar's worth of aggregated rows, as
    surface cells do) are hash-partitioned over all cores instead: writing
    thousands of small folders is then spread over every core rather than
    coalesced into one task.
    """
    cols = list(partition_by)
    if not cols:
        clustered = df
    elif bounded:
        clustered = df.repartition(df.sparkSession.sparkContext.defaultParallelism, *cols)
    else:
        clustered = df.hint("rebalance", *cols)
    writer = (
        clustered
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .format(fmt)
    )
    if fmt == "csv":
        writer = writer.option("header", True)
    if compression:
        writer = writer.option("compression", compression)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.save(path)
    return path


def write_extract(df: DataFrame, root: str, covered: Chosen, keys: Sequence[str] = (), facts: DataFrame | None = None) -> DataFrame:
    """Store an extract by month, rebuild the yearly tables of its years, and return the extract's stored rows.

    ``covered`` tells which partitions, given as their values of ``keys``, year and month, the run stands for: those
    without rows disappear. The tables ``monthly``, ``yearly`` and, with ``facts``, the file counts ``files`` in the
    folder ``root`` change in one step. Every row stands in its year once, and other months and curves stay.
    """
    tables = ResultTables(df.sparkSession, root)
    months = lambda: set(tables.tables["monthly"].parts) if "monthly" in tables.tables else set()
    before = months()
    rows = tables.replace("monthly", df, [*keys, "year", "month"], covered)
    years = {values[:-1] for _, values in before ^ months()}
    changed = tables.read("monthly", lambda values: values[:-1] in years)
    tables.replace("yearly", changed, [*keys, "year"], lambda values: values in years)
    if facts is not None:
        tables.replace("files", extract_file_counts(facts, rows, "csv"), [], everything)
    tables.publish()
    return rows


def in_period(year: object = None, month: object = None, curves: Sequence[str] | None = None, start: object = None, end: object = None) -> Chosen:
    """Which partitions, by (curve,) year and month, a run of these parameters stands for. A full range replaces the year."""
    names = None if curves is None else {c.upper() for c in curves}
    first, last = (f"{d}"[:7] for d in (start, end)) if start is not None and end is not None else (None, None)

    def covered(values: Values) -> bool:
        y, m = values[-2:]
        return (
            (names is None or (values[0] or "").upper() in names)
            and (month is None or int(m or 0) == int(str(month)))
            and (first <= f"{y}-{m}" <= last if first else year is None or int(y or 0) == int(str(year)))
        )

    return covered


def read_monthly(spark: SparkSession, root: str, year: object = None) -> DataFrame:
    """The stored months of an extract, optionally of one year."""
    return ResultTables(spark, root).read("monthly", None if year is None else in_period(year))


def read_yearly(spark: SparkSession, root: str, year: object) -> DataFrame:
    """One year of the combined table."""
    return ResultTables(spark, root).read("yearly", lambda values: values[-1] == f"{int(str(year)):04d}")


def surface_lines(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The lines of one CSV table per surface: the levels it has as column heads, then a line per date.

    ``place`` is null for the first line and the date for the others. An empty value stands for a cell that is missing.
    """
    levels = cells.groupBy(*keys).agg(F.array_sort(F.collect_set("moneyness")).alias("levels"))
    # At most one value for each level of the ladder comes together here.
    dates = cells.groupBy(*keys, "date").agg(F.map_from_entries(F.collect_list(F.struct("moneyness", "vol"))).alias("vols"))
    heads = levels.select(*keys, F.lit(None).cast("timestamp_ntz").alias("place"), F.concat(F.lit("date,"), F.array_join(F.col("levels").cast("array<string>"), ",")).alias("line"))
    vols = F.array_join(F.transform("levels", lambda level: F.coalesce(F.try_element_at("vols", level).cast("string"), F.lit(""))), ",")
    same = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    lines = dates.alias("a").join(levels.alias("b"), same).select(*[f"a.{k}" for k in keys], F.col("date").alias("place"), F.concat_ws(",", F.col("date").cast("string"), vols).alias("line"))
    return heads.unionByName(lines)


def write_surface_tables(cells: DataFrame, root: str, covered: Chosen = everything, **beside: DataFrame) -> None:
    """One compressed CSV file per curve and period, with a column for each moneyness level that it has, sorted by date.

    The files are the table ``surfaces`` of the folder ``root``; further tables can be stored ``beside`` it. Surfaces that
    are ``covered``, by curve, kind of period and period, and no longer exist disappear.
    """
    keys = ["basis", "period_kind", "period"]
    tables = ResultTables(cells.sparkSession, root)
    # A surface is bounded by calendar and ladder, so one task writes it whole and in order.
    lines = surface_lines(cells, keys).repartition(*keys).sortWithinPartitions(*keys, F.asc_nulls_first("place")).drop("place")
    tables.replace("surfaces", lines, keys, covered, clustered=True, fmt="text", compression="gzip")
    for name, df in beside.items():
        tables.replace(name, df, [], everything)
    tables.publish()


def read_surface_tables(spark: SparkSession, root: str, chosen: Chosen | None = None) -> DataFrame:
    """The cells of stored surface tables, each file read by its own first line."""
    keys = ["basis", "period_kind", "period"]
    lines = ResultTables(spark, root).read("surfaces", chosen).select(*keys, F.split("line", ",").alias("cells"))
    heads = lines.where(F.col("cells")[0] == "date").select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("cells").alias("heads"))
    joined = lines.where(F.col("cells")[0] != "date").join(heads, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    pairs = F.explode(F.slice(F.arrays_zip("heads", "cells"), F.lit(2), F.size("cells") - 1))
    found = joined.select(*keys, F.col("cells")[0].cast("timestamp_ntz").alias("date"), pairs.alias("pair")).where("pair.cells <> ''")
    return found.select(*keys, "date", F.col("pair.heads").cast("double").alias("moneyness"), F.col("pair.cells").cast("double").alias("vol"))


def write_surface_cells(cells: DataFrame, root: str, keys: Sequence[str] = ("basis",)) -> str:
    """Long surface cells partitioned by curve, period kind and period."""
    return write_partitioned(cells, root, [*keys, "period_kind", "period"], bounded=True)


def write_series_report(report: DataFrame, root: str, window: int = 21, keys: Sequence[str] = ("basis",)) -> str:
    """The report's three sheets as one long table partitioned by curve and kind of sheet.

    The kind (original, rolling or change) does not name the window, so a run
    with another window replaces the curve's rolling sheet.
    """
    sheets = report_sheets(report, window, keys).withColumn("kind", sheet_kind(F.col("sheet")))
    return write_partitioned(sheets, root, [*keys, "kind"], bounded=True)


def sheet_kind(sheet: Column) -> Column:
    return F.when(sheet.startswith("Rolling"), "rolling").when(sheet == "Daily_Change", "change").otherwise("original")


def read_series_report(spark: SparkSession, root: str, basis: str) -> DataFrame:
    """One curve's stored sheets side by side: a row per date and series, with the rolling sheet's window."""
    schema = "sheet string, date timestamp_ntz, series string, value double, basis string, kind string"
    sheets = spark.read.schema(schema).parquet(root).where(F.col("basis") == basis)
    value = lambda kind: F.max(F.when(F.col("kind") == kind, F.col("value")))
    window = F.max(F.when(F.col("kind") == "rolling", F.regexp_extract("sheet", "[0-9]+", 0).try_cast("int")))
    return sheets.groupBy("basis", "date", "series").agg(
        value("original").alias("vol"), value("rolling").alias("rolling_mean"), value("change").alias("daily_change"), window.alias("window")
    )


def export_series_report(report: DataFrame, root: str) -> None:
    """One gzip-compressed CSV file per curve and kind of sheet: date, series and value, in that order.

    A sheet is bounded by the calendar, so one task writes it whole. A rerun replaces the files of its curves.
    """
    sheets = report_sheets(report).select("basis", sheet_kind(F.col("sheet")).alias("kind"), "date", "series", "value")
    parts = ["basis", "kind"]
    (
        sheets.repartition(*parts)
        .sortWithinPartitions(*parts, "date", "series")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .csv(root, header=True, compression="gzip", escape='"')
    )


def exported_sheets(spark: SparkSession, root: str, window: int) -> DataFrame:
    """The data lines, and those with a value, of every exported file."""
    schema = "date timestamp_ntz, series string, value double, basis string, kind string"
    lines = spark.read.schema(schema).csv(root, header=True, escape='"')
    sheet = F.when(F.col("kind") == "rolling", f"Rolling_{window}D").when(F.col("kind") == "change", "Daily_Change").otherwise("Original_TS")
    return lines.groupBy("basis", sheet.alias("sheet")).agg(F.count("*").alias("rows"), F.count("value").alias("filled"))


SURFACE_CELL_SCHEMA = T.StructType(
    [
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("moneyness", T.DoubleType()),
        T.StructField("vol", T.DoubleType()),
        T.StructField("date_ordinal", T.IntegerType()),
        T.StructField("quotes", T.LongType()),
        T.StructField("basis", T.StringType()),
        T.StructField("period_kind", T.StringType()),
        T.StructField("period", T.StringType()),
    ]
)


def read_surface(spark: SparkSession, root: str, basis: str, period_kind: str, period: str) -> DataFrame:
    """Reload one curve's surface for one period from ``write_surface_cells`` output.

    An explicit schema keeps partition values as text ('2024-03', '03'), and the
    equality filters on partition columns prune every other folder.
    """
    df = spark.read.schema(SURFACE_CELL_SCHEMA).parquet(root)
    return df.where(
        (F.col("basis") == basis) & (F.col("period_kind") == period_kind) & (F.col("period") == period)
    )
