"""End-to-end jobs over the quote archive (``vol_quotes`` + ``quote_files``).

Each job takes a ``SparkSession`` and the folder holding the tables, builds one
lazy plan and returns it as a DataFrame. Jobs whose results are stored take an
``out`` folder; when it is given they also write their tables there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from volforge.functions import columns as C
from volforge.functions.ladder import CATALOG_YEARS, DEFAULT_STRIKES, DEFAULT_WINDOW, HIST_TYPE, LADDER_LABELS
from volforge.operators import extract as X
from volforge.operators import series as S
from volforge.operators import surface as V
from volforge.operators.clean import clean_quotes as clean_op
from volforge.operators.clean import surface_quotes
from volforge.session import stored_once, work_dir
from volforge.sinks import tables as K
from volforge.sinks.snapshots import ResultTables, everything
from volforge.sources.archive import file_facts, read_files, read_quotes, read_table

# Default curve and year of the single-curve jobs (an analysis run covers one
# curve and one year); every job accepts others.
DEFAULT_CURVE = "CENTRAL HUB"
DEFAULT_YEAR = "2024"


def _archive(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_quotes(spark, tables_dir), file_facts(read_files(spark, tables_dir))


# ---------------------------------------------------------------- cleaning


def clean_quotes(spark: SparkSession, tables_dir: str, out: str | None = None, date_layouts: Sequence[str] = C.DATE_LAYOUTS) -> DataFrame:
    """Typed, normalised quotes with calendar fields and moneyness; one row per quote line."""
    quotes, facts = _archive(spark, tables_dir)
    df = clean_op(quotes, facts, date_layouts)
    if out:
        K.write_partitioned(df, out, ["year", "month"])
    return df


def surface_input(spark: SparkSession, tables_dir: str, date_layouts: Sequence[str] = C.DATE_LAYOUTS) -> DataFrame:
    """Cleaned quotes of '.csv' files with date, moneyness and mid present."""
    return surface_quotes(*_archive(spark, tables_dir), date_layouts)


# ---------------------------------------------------------------- extracts


def extract_strikes(
    spark: SparkSession,
    tables_dir: str,
    curves: Sequence[str] = (DEFAULT_CURVE,),
    year=DEFAULT_YEAR,
    month=None,
    strikes: Sequence[str] = DEFAULT_STRIKES,
    out: str | None = None,
) -> DataFrame:
    """Quotes of chosen curves and strikes for one year (optionally one month).

    With ``out`` the folder keeps the tables ``monthly``, ``yearly`` and
    ``files`` (file counts); a month or year that has no rows any more disappears.
    """
    quotes, facts = _archive(spark, tables_dir)
    df = X.strike_extract(quotes, facts, list(curves), year, month, strikes)
    if out:
        return K.write_extract(df, out, K.in_period(year, month), facts=facts)
    return df


def yearly_from_stored_months(spark: SparkSession, tables_dir: str, year=DEFAULT_YEAR, month="03", out: str | None = None) -> DataFrame:
    """The yearly extract of all catalog curves after one month was run again with every strike of the ladder."""
    out = out or work_dir(spark, "yearly_from_stored_months")
    curves = [r["basis"] for r in read_table(spark, tables_dir, "curves").select("basis").collect()]
    rows = extract_strikes(spark, tables_dir, curves, year, out=out)
    extract_strikes(spark, tables_dir, curves, year, month, LADDER_LABELS, out=out)
    return K.read_yearly(spark, out, year).select(*rows.columns)


def extract_quotes(
    spark: SparkSession,
    tables_dir: str,
    curves: Sequence[str] = (DEFAULT_CURVE, "GULF POOL"),
    year=DEFAULT_YEAR,
    type_="ATM",
    call_put=None,
    month=None,
    start="2024-03-01",
    end="2024-06-30",
    out: str | None = None,
) -> DataFrame:
    """General extract: curves, optional type and side, a year or an inclusive range."""
    quotes, facts = _archive(spark, tables_dir)
    df = X.quote_extract(quotes, facts, list(curves), year, type_, call_put, month, start, end)
    if out:
        return K.write_extract(df, out, K.in_period(year, month, curves, start, end), ["basis"])
    return df


def extract_ewma(
    spark: SparkSession,
    tables_dir: str,
    curve: str = DEFAULT_CURVE,
    year=DEFAULT_YEAR,
    out: str | None = None,
) -> DataFrame:
    """One curve's HIST/EWMA quotes for a year, dated by the file-name date."""
    quotes, facts = _archive(spark, tables_dir)
    df = X.ewma_extract(quotes, facts, [year], [curve])
    if out:
        return K.write_extract(df, out, K.in_period(year), facts=facts)
    return df


def extract_all_curves(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Strike extract (default strikes) of every catalog curve for every year at once."""
    quotes, facts = _archive(spark, tables_dir)
    curves = read_table(spark, tables_dir, "curves")
    df = X.strike_extract(quotes, facts, curves, None, None, DEFAULT_STRIKES)
    if out:
        return K.write_extract(df, out, everything, ["basis"])
    return df


def ewma_extract_all_curves(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """EWMA extract of every catalog curve for every catalog year, dated by file name."""
    quotes, facts = _archive(spark, tables_dir)
    curves = read_table(spark, tables_dir, "curves")
    df = X.ewma_extract(quotes, facts, CATALOG_YEARS, curves)
    if out:
        return K.write_extract(df, out, everything, ["basis"])
    return df


# ---------------------------------------------------------------- surfaces


def _curve_rows(spark, tables_dir, curve, ignore_case=False, date_layouts=C.DATE_LAYOUTS):
    rows = surface_input(spark, tables_dir, date_layouts)
    if ignore_case:
        return rows.where(F.upper("basis") == F.upper(F.lit(curve))).withColumn("basis", F.lit(curve))
    return rows.where(F.col("basis") == curve)


def vol_surfaces(
    spark: SparkSession,
    tables_dir: str,
    curve: str = DEFAULT_CURVE,
    out: str | None = None,
    ignore_case: bool = False,
    date_layouts: Sequence[str] = C.DATE_LAYOUTS,
) -> DataFrame:
    """Monthly and yearly surfaces of one curve.

    The curve is matched exactly; with ``ignore_case`` its other spellings are pooled under the name as given.
    """
    cells = V.surface_cells(_curve_rows(spark, tables_dir, curve, ignore_case, date_layouts))
    if out:
        K.write_surface_tables(cells, out, lambda values: values[0] == curve)
    return cells.select(*V.SURFACE_COLUMNS)


def surfaces_for_range(
    spark: SparkSession,
    tables_dir: str,
    curve: str = DEFAULT_CURVE,
    start: str = "2024-02-15",
    end: str = "2024-04-10",
) -> DataFrame:
    """One curve's surfaces from quotes dated within an inclusive range (end at midnight)."""
    rows = _curve_rows(spark, tables_dir, curve).where(
        F.col("date").between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"))
    )
    return V.surface_cells(rows).select(*V.SURFACE_COLUMNS)


def surface_cells_for_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly and yearly cells of every curve, with the number of quotes behind each."""
    return V.surface_cells(surface_input(spark, tables_dir))


def surfaces_all_curves(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Monthly and yearly surfaces of every curve and period in one job."""
    cells = V.surface_cells(surface_input(spark, tables_dir))
    if out:
        K.write_surface_cells(cells, out)
    return cells.select(*V.SURFACE_COLUMNS)


def surface_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each monthly surface cell with the last earlier cell of its curve and moneyness, and the change since."""
    cells = V.monthly_cells(surface_input(spark, tables_dir))
    earlier = Window.partitionBy("basis", "moneyness").orderBy("date")
    return cells.select(
        "basis", "period", "date", "moneyness", "vol",
        F.lag("date").over(earlier).alias("prev_date"),
        F.lag("vol").over(earlier).alias("prev_vol"),
    ).withColumn("change", F.col("vol") - F.col("prev_vol"))


def surface_by_call_put(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly surfaces with the option side as a further key."""
    rows = surface_input(spark, tables_dir).where(F.col("call_put").isNotNull())
    cells = V.monthly_cells(rows, ["basis", "call_put"])
    return cells.select(*V.SURFACE_COLUMNS, "call_put")


def surface_by_contract_month(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Monthly surfaces of each contract month; quotes without one drop.

    With ``out`` the cells are written partitioned by curve and month.
    """
    rows = surface_input(spark, tables_dir).where(F.col("contract_month").isNotNull())
    cells = V.monthly_cells(rows, ["basis", "contract_month"])
    cells = cells.select("basis", "period", "date", "moneyness", "contract_month", "vol", "quotes", "date_ordinal")
    if out:
        K.write_partitioned(cells, out, ["basis", "period"], bounded=True)
    return cells


def curve_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely the at-the-money volatility of every two catalog curves moves together."""
    curves = read_table(spark, tables_dir, "curves").select(F.col("basis").alias("curve"))
    rows = surface_input(spark, tables_dir).where(F.col("moneyness") == 0)
    # The catalog is a fixed, small list of curves, so it is broadcast.
    named = rows.join(F.broadcast(curves), F.upper(rows["basis"]) == F.upper("curve"))
    levels = named.groupBy("curve", "date").agg(F.avg("mid").alias("level"))
    return S.change_correlation(levels, curves)


def surface_wide(
    spark: SparkSession, tables_dir: str, curve: str = DEFAULT_CURVE, out: str | None = None
) -> DataFrame:
    """Wide surface tables of one curve: a row per period and date, 13 fixed level columns."""
    cells = V.surface_cells(surface_input(spark, tables_dir).where(F.col("basis") == curve))
    if out:
        K.write_surface_tables(cells, out, lambda values: values[0] == curve)
    return V.surface_wide(cells)


def surface_table_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Export every surface as a compressed CSV table with only the levels it has, and list what was written.

    The files and the list are the tables ``surfaces`` and ``manifest`` of the folder ``out``. A rerun replaces both in
    one step, so that no surface is left that the archive no longer has.
    """
    out = out or work_dir(spark, "surface-tables")
    cells = stored_once(surface_cells_for_all(spark, tables_dir).where("basis <> ''"), "surface-cells")
    keys = ["basis", "period_kind", "period"]
    levels = F.array_sort(F.collect_set("moneyness")).cast("array<string>")
    manifest = cells.groupBy(*keys).agg(F.concat(F.array(F.lit("date")), levels).alias("header"), F.count_distinct("date").alias("rows"), F.count("*").alias("filled"))
    manifest = manifest.select(*keys, C.surface_name("basis", "period_kind", "period").alias("name"), "header", "rows", "filled")
    K.write_surface_tables(cells, out, manifest=manifest)
    return ResultTables(spark, out).read("manifest")


def surface_mesh(spark: SparkSession, tables_dir: str, curve: str = DEFAULT_CURVE) -> DataFrame:
    """Dense level-by-day grid of each of one curve's surface periods; holes are null."""
    cells = V.surface_cells(surface_input(spark, tables_dir).where(F.col("basis") == curve))
    return V.surface_mesh(cells)


def surface_strike_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Levels present, dates and cells of every curve's surface periods."""
    return V.surface_levels(V.surface_cells(surface_input(spark, tables_dir)))


def distinct_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The months and years each curve has surface data for."""
    rows = surface_input(spark, tables_dir)
    months = rows.select("basis", C.year_month_text("date").alias("p")).distinct()
    kinds = F.array(
        F.struct(F.lit("month").alias("period_kind"), F.col("p").alias("period")),
        F.struct(F.lit("year").alias("period_kind"), F.substring("p", 1, 4).alias("period")),
    )
    return months.select("basis", F.inline(kinds)).distinct()


def surface_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per curve and month: dates, levels, cells and quotes behind the monthly surface."""
    return V.surface_coverage(surface_input(spark, tables_dir))


def unpivot_surface(spark: SparkSession, tables_dir: str, curve: str = DEFAULT_CURVE) -> DataFrame:
    """Round trip: wide monthly tables with ladder-label columns read back as long cells."""
    cells = V.surface_cells(surface_input(spark, tables_dir).where(F.col("basis") == curve))
    wide = V.wide_with_labels(V.surface_wide(cells).where(F.col("period_kind") == "month"))
    long = V.unpivot_wide(wide, ["basis", "period_kind", "period", "date", "date_ordinal"])
    return long.select("period", "date", "moneyness", "vol")


def read_result(
    spark: SparkSession,
    tables_dir: str,
    curve: str = DEFAULT_CURVE,
    period_kind: str = "month",
    period: str = "2024-03",
    root: str | None = None,
) -> DataFrame:
    """Write every surface partitioned by curve and period, then reload one of them."""
    root = root or work_dir(spark, "surfaces")
    K.write_surface_cells(V.surface_cells(surface_input(spark, tables_dir)), root)
    return K.read_surface(spark, root, curve, period_kind, period).select(*V.SURFACE_COLUMNS)


# ---------------------------------------------------------------- series


def _numeric(df: DataFrame) -> DataFrame:
    return df.withColumn("mid", C.parse_mid("mid")).where(F.col("mid").isNotNull())


def ewma_series_rows(spark, tables_dir, curve, year, start=None, end=None) -> DataFrame:
    """EWMA extract rows of one curve and year with numeric mid, optionally within a range."""
    quotes, facts = _archive(spark, tables_dir)
    rows = _numeric(X.ewma_extract(quotes, facts, [year], [curve], with_file_flags=True))
    if start is not None and end is not None:
        rows = rows.where(
            F.col("date").between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"))
        )
    return rows.withColumn("basis", F.lit(curve))


def vol_time_series(
    spark: SparkSession,
    tables_dir: str,
    curve: str = DEFAULT_CURVE,
    year=DEFAULT_YEAR,
    window: int = DEFAULT_WINDOW,
    out: str | None = None,
) -> DataFrame:
    """One curve's EWMA series for a year with rolling mean and daily shock."""
    rows = ewma_series_rows(spark, tables_dir, curve, year)
    report = S.series_report(S.ewma_cells(rows), window=window)
    if out:
        K.write_series_report(report, out, window)
    return report


def series_for_range(
    spark: SparkSession,
    tables_dir: str,
    curve: str = DEFAULT_CURVE,
    year=DEFAULT_YEAR,
    start: str = "2024-03-01",
    end: str = "2024-06-28",
    window: int = DEFAULT_WINDOW,
) -> DataFrame:
    """The EWMA series limited to a date range before averaging: no warm-up rows."""
    rows = ewma_series_rows(spark, tables_dir, curve, year, start, end)
    return S.series_report(S.ewma_cells(rows), window=window)


def _strike_rows(spark, tables_dir, curves, year, strikes=DEFAULT_STRIKES) -> DataFrame:
    quotes, facts = _archive(spark, tables_dir)
    return _numeric(X.strike_extract(quotes, facts, curves, year, None, strikes))


def contract_time_series(
    spark: SparkSession,
    tables_dir: str,
    curve: str = DEFAULT_CURVE,
    year=DEFAULT_YEAR,
    window: int = DEFAULT_WINDOW,
    out: str | None = None,
) -> DataFrame:
    """Per-contract-month series of one curve's strike extract, with rolling mean and shock."""
    rows = _strike_rows(spark, tables_dir, [curve], year).withColumn("basis", F.lit(curve))
    report = S.series_report(S.contract_cells(rows), window=window)
    if out:
        K.write_series_report(report, out, window)
    return report


def series_all_curves(
    spark: SparkSession,
    tables_dir: str,
    year=DEFAULT_YEAR,
    window: int = DEFAULT_WINDOW,
    out: str | None = None,
) -> DataFrame:
    """EWMA series, rolling mean and shock of every curve at once (curves case-folded)."""
    quotes, facts = _archive(spark, tables_dir)
    rows = _numeric(X.ewma_extract(quotes, facts, [year], None, with_file_flags=True))
    rows = rows.withColumn("basis", F.upper("basis"))
    report = S.series_report(S.ewma_cells(rows), window=window)
    if out:
        K.write_series_report(report, out, window)
    return report


def series_of_every_year(spark: SparkSession, tables_dir: str, window: int = DEFAULT_WINDOW) -> DataFrame:
    """The yearly series reports of ``series_all_curves`` for all catalog years together."""
    quotes, facts = _archive(spark, tables_dir)
    rows = _numeric(X.ewma_extract(quotes, facts, CATALOG_YEARS, None, with_file_flags=True))
    rows, keys = rows.withColumn("basis", F.upper("basis")), ["basis", "year"]
    return S.series_report(S.ewma_cells(rows, keys), keys, window).select(*S.SERIES_COLUMNS)


def contract_series_all_curves(
    spark: SparkSession, tables_dir: str, year=DEFAULT_YEAR, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Per-contract-month series of every curve's strike extract (curves case-folded)."""
    rows = _strike_rows(spark, tables_dir, None, year).withColumn("basis", F.upper("basis"))
    return S.series_report(S.contract_cells(rows), window=window)


def rolling_window_sweep(
    spark: SparkSession, tables_dir: str, year=DEFAULT_YEAR, windows: Sequence[int] = (5, 21, 60)
) -> DataFrame:
    """Contract series of every curve smoothed with each compared window, labelled by window.

    The cells and grid are computed once, and all windows are evaluated in a
    single window pass over the (small) grid.
    """
    rows = _strike_rows(spark, tables_dir, None, year).withColumn("basis", F.upper("basis"))
    grid = S.densify(S.contract_cells(rows))
    return S.rolling_sweep(grid, windows).select(*S.SERIES_COLUMNS, "window")


def series_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days and the range of raw and smoothed vol of every contract series."""
    return S.series_range(contract_series_all_curves(spark, tables_dir))


def first_n_series(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """All rows of each curve's first three contract series (ranked as text)."""
    return S.first_n_series(contract_series_all_curves(spark, tables_dir), n)


def largest_daily_shocks(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each curve's ten largest absolute daily changes of the EWMA rolling mean."""
    return S.largest_shocks(series_all_curves(spark, tables_dir), k)


def first_curve_label(
    spark: SparkSession, tables_dir: str, curve: str = DEFAULT_CURVE.lower(), year=DEFAULT_YEAR
) -> DataFrame:
    """Label of a series report: the trimmed spelling of the earliest quote's curve.

    Ties on the earliest date go to the smallest spelling; no rows gives the curve as typed.
    """
    quotes, facts = _archive(spark, tables_dir)
    rows = _numeric(X.ewma_extract(quotes, facts, [year], [curve]))
    best = rows.agg(F.min(F.struct("date", "basis")).alias("m"))
    return best.select(F.coalesce(F.col("m.basis"), F.lit(curve)).alias("label"))


def write_series_report(
    spark: SparkSession, tables_dir: str, window: int = DEFAULT_WINDOW, out: str | None = None
) -> DataFrame:
    """One curve's contract series report as three sheets in one long table."""
    report = contract_time_series(spark, tables_dir, window=window)
    if out:
        K.write_series_report(report, out, window)
    return S.report_sheets(report, window)


def series_report_wide(spark: SparkSession, tables_dir: str, window: int = DEFAULT_WINDOW) -> DataFrame:
    """The contract series report in wide layout: a row per sheet and date, a column per series."""
    report = contract_time_series(spark, tables_dir, window=window)
    sheets = S.report_sheets(report, window)
    return sheets.groupBy("basis", "sheet", "date").pivot("series").agg(F.first("value"))


def reload_series_report(
    spark: SparkSession,
    tables_dir: str,
    curve: str = DEFAULT_CURVE,
    year=DEFAULT_YEAR,
    windows: Sequence[int] = (5, DEFAULT_WINDOW),
    out: str | None = None,
) -> DataFrame:
    """Store every curve's series report with one window after the other, then reload one curve's sheets.

    Each report replaces the one before it, so the last window is the one reloaded.
    """
    out = out or work_dir(spark, "series_reports")
    for window in windows:
        series_all_curves(spark, tables_dir, year, window, out)
    return K.read_series_report(spark, out, curve)


def series_report_export(
    spark: SparkSession, tables_dir: str, year=DEFAULT_YEAR, window: int = DEFAULT_WINDOW, out: str | None = None
) -> DataFrame:
    """Export every curve's series report, a gzip-compressed CSV file per sheet, and list what was written.

    The files lie under ``out/sheets``, the manifest under ``out/manifest``.
    """
    out = out or work_dir(spark, "series_export")
    K.export_series_report(series_all_curves(spark, tables_dir, year, window), f"{out}/sheets")
    manifest = K.exported_sheets(spark, f"{out}/sheets", window)
    manifest.write.mode("overwrite").parquet(f"{out}/manifest")
    return spark.read.parquet(f"{out}/manifest")


def flag_surface_available(spark: SparkSession, tables_dir: str, curve: str = DEFAULT_CURVE) -> DataFrame:
    """Mark each contract month of a curve's series whose own month has a surface cell."""
    series = contract_time_series(spark, tables_dir, curve).select("basis", "series").distinct()
    months = (
        surface_input(spark, tables_dir)
        .where(F.col("basis") == curve)
        .select(C.year_month_text("date").alias("series"))
        .distinct()
        .withColumn("has_surface", F.lit(True))
    )
    return series.join(months, "series", "left").select(
        "basis",
        F.col("series").alias("contract_month"),
        F.coalesce("has_surface", F.lit(False)).alias("has_surface"),
    )


# ---------------------------------------------------------------- the full analysis run


def surfaces_and_series(cells: DataFrame, report: DataFrame) -> DataFrame:
    """Surface cells and series rows in one table, told apart by ``output``; the columns of the other kind are null."""
    surf = cells.select(
        F.lit("surface").alias("output"),
        "basis",
        "period_kind",
        "period",
        "date",
        "moneyness",
        F.lit(None).cast("string").alias("series"),
        "vol",
        F.lit(None).cast("double").alias("rolling_mean"),
        F.lit(None).cast("double").alias("daily_change"),
    )
    ser = report.select(
        F.lit("series").alias("output"),
        "basis",
        F.lit(None).cast("string").alias("period_kind"),
        F.lit(None).cast("string").alias("period"),
        "date",
        F.lit(None).cast("double").alias("moneyness"),
        "series",
        "vol",
        "rolling_mean",
        "daily_change",
    )
    return surf.unionByName(ser)


def full_analysis_run(
    spark: SparkSession,
    tables_dir: str,
    curve: str = DEFAULT_CURVE,
    year=DEFAULT_YEAR,
    month=None,
    strikes: Sequence[str] = DEFAULT_STRIKES,
    window: int = DEFAULT_WINDOW,
    start: str | None = None,
    end: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Strike extract -> surfaces and EWMA extract -> series, from one scan of the archive.

    The scan keeps the curve's lines of the asked strikes and of the EWMA series; both extracts are made from those.
    Month and range limit the quotes of both before any averaging. Surfaces match the curve exactly, so
    differently-cased rows drop there. With ``out`` extracts, surfaces and series report are stored below it.
    """
    quotes, facts = _archive(spark, tables_dir)
    types = [HIST_TYPE, *(s.strip().upper() for s in strikes)]
    asked = (F.upper(C.utrim("basis")) == curve.upper()) & C.norm_key("type").isin(types)
    lines = stored_once(quotes.where(asked), "curve-lines")
    within = F.lit(True) if month is None else C.month_text("date") == f"{int(month):02d}"
    if start is not None and end is not None:
        within &= F.col("date").between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"))
    strikes_x = X.strike_extract(lines, facts, [curve], year, None, strikes).where(within)
    ewma_x = X.ewma_extract(lines, facts, [year], [curve], with_file_flags=True).where(within)
    surf_rows = V.surface_rows(
        strikes_x.select(
            "basis",
            "date",
            C.strike_to_moneyness("type").alias("moneyness"),
            C.parse_mid("mid").alias("mid"),
        )
    ).where(F.col("basis") == curve)
    cells = V.surface_cells(surf_rows)
    report = S.series_report(S.ewma_cells(_numeric(ewma_x).withColumn("basis", F.lit(curve))), window=window)
    if out:
        covered = K.in_period(year, month, None, start, end)
        K.write_extract(strikes_x, f"{out}/strike_extract", covered)
        K.write_extract(ewma_x.drop("has_contract_month"), f"{out}/ewma_extract", covered)
        K.write_surface_tables(cells, f"{out}/surfaces", lambda values: values[0] == curve)
        K.write_series_report(report, f"{out}/series", window)
    return surfaces_and_series(cells, report)


def export_results(
    spark: SparkSession,
    tables_dir: str,
    curve: str = DEFAULT_CURVE,
    year=DEFAULT_YEAR,
    window: int = DEFAULT_WINDOW,
    out: str | None = None,
) -> DataFrame:
    """Name a curve's surfaces of a year and its series report; list what is written.

    Surfaces are named '{curve}_{yyyy-MM}_surface' and '{curve}_{yyyy}_YEARLY_surface'
    (spaces as '_'), the report '{label}_{curve}_combined_time_series'. With ``out``
    each named result is written gzip-compressed under ``out/surfaces/name=...`` or
    ``out/series/name=...`` and the manifest under ``out/manifest``.
    """
    cells = V.surface_cells(surface_input(spark, tables_dir).where(F.col("basis") == curve))
    cells = cells.where(F.substring("period", 1, 4) == str(year))
    named = cells.withColumn("name", C.surface_name(F.lit(curve), "period_kind", "period"))
    surf_manifest = named.groupBy("name").agg(F.lit("surface").alias("kind"), F.count("*").alias("rows"))
    report = vol_time_series(spark, tables_dir, curve, year, window)
    # The label is a one-row aggregate; joining on a constant key attaches it to each row.
    label = first_curve_label(spark, tables_dir, curve, year).select(
        F.lit(1).alias("_one"), C.series_report_name("label", F.lit(curve)).alias("name")
    )
    ser_manifest = (
        report.agg(F.count("*").alias("rows"))
        .where(F.col("rows") > 0)
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(label), "_one")
        .select("name", F.lit("series").alias("kind"), "rows")
    )
    manifest = surf_manifest.unionByName(ser_manifest)
    if out:
        K.write_partitioned(
            named.select("name", "period_kind", "period", "date", "moneyness", "vol", "date_ordinal"),
            f"{out}/surfaces", ["name"], fmt="csv", compression="gzip",
        )
        report_named = report.withColumn("_one", F.lit(1)).join(F.broadcast(label), "_one").drop("_one")
        K.write_partitioned(report_named, f"{out}/series", ["name"], fmt="csv", compression="gzip")
        manifest.write.mode("overwrite").parquet(f"{out}/manifest")
    return manifest
