"""Jobs over landing drops (``landing_files``): scan, validate, ingest and analyse.

All jobs decode the drop inside executor tasks and never unpack to disk. The
ingest job writes a manifest, a quarantine of skipped sources and appends the
good rows to a quote table, adding no file twice on a rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from volforge.functions import columns as C
from volforge.functions.ladder import DEFAULT_STRIKES, DEFAULT_WINDOW, EWMA_SIDE, HIST_TYPE
from volforge.operators import surface as V
from volforge.operators.clean import surface_quotes
from volforge.operators.ledger import CELL, file_cells, refresh_surfaces
from volforge.operators.merge import create_archive, last_digests, merge_by_file, merge_files, merge_into_table, remove_files
from volforge.operators.quality import quality_counts
from volforge.operators.series import ewma_cells, series_report
from volforge.plans.archive import DEFAULT_CURVE, surfaces_and_series
from volforge.session import read_if_written, stored_once, work_dir
from volforge.sinks.snapshots import ResultTables, everything
from volforge.sinks.tables import write_extract, write_series_report, write_surface_tables
from volforge.sources import landing as L
from volforge.sources.archive import file_facts, read_files, read_quotes


def list_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV files of a drop (any-case '.csv', not hidden), flagging names ending in lower-case '.csv'."""
    return L.list_csv_files(L.read_landing(spark, tables_dir))


def scan_zip_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank lines of the UTF-8 CSV members of ZIP archives, header included."""
    lines = L.landing_lines(L.read_landing(spark, tables_dir))
    return lines.where(
        F.col("member").isNotNull() & F.col("encoding").isin("utf-8", "utf-8-bom")
    ).select("file_id", "member", "line_no", "line")


def scan_csv_tolerant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient parse of plain UTF-8 CSV files: long lines drop, short ones pad with null."""
    rows = L.landing_rows(L.read_landing(spark, tables_dir))
    keep = (
        F.col("member").isNull()
        & F.col("encoding").isin("utf-8", "utf-8-bom")
        & (F.col("fields") <= F.col("header_len"))
    )
    return rows.where(keep).select(
        "file_id", "line_no", "fields", "basis", "type", "call_put", "mid", "curve_date", "contract_month"
    )


def scan_csv_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoding class (utf-8, utf-8-bom, utf-16, undecodable) of each plain CSV file."""
    return L.encodings(L.landing_sources(L.read_landing(spark, tables_dir)))


def file_status_manifest(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Status of every plain file and ZIP member of a drop: ok or why it is skipped."""
    manifest = L.file_status(L.landing_sources(L.read_landing(spark, tables_dir)))
    if out:
        manifest.write.mode("overwrite").parquet(f"{out}/manifest")
    return manifest


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files found, used and skipped by an ingest of the drop, and the rows it reads."""
    landing = L.read_landing(spark, tables_dir)
    manifest = L.file_status(L.landing_sources(landing))
    files = manifest.agg(
        F.count_if(F.col("status") != "not_csv").alias("files_found"),
        F.count_if(F.col("status") == "ok").alias("files_ok"),
    ).withColumn("_one", F.lit(1))
    rows = L.ingest_rows(L.landing_rows(landing)).agg(F.count("*").alias("rows")).withColumn("_one", F.lit(1))
    # Both sides are single-row aggregates; the constant key pairs them.
    return files.join(rows, "_one").select(
        "files_found",
        "files_ok",
        (F.col("files_found") - F.col("files_ok")).alias("files_skipped"),
        "rows",
    )


def ingest_landing_files(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Quote rows of every usable source of the drop, aligned by each source's header.

    With ``out`` the job also writes ``out/manifest`` (status of every source),
    ``out/quarantine`` (skipped sources with their reason) and appends the rows
    to ``out/quotes``, skipping file ids already there.
    """
    landing = L.read_landing(spark, tables_dir)
    rows = L.ingest_rows(L.landing_rows(landing))
    if out:
        ingest_drop(spark, landing, out)
    return rows


def ingest_folder(spark: SparkSession, folder: str, out: str | None = None, year: int | None = None) -> DataFrame:
    """Quote rows of all usable CSV files and ZIP members below a folder, with each file's path below it.

    Damaged files and members are skipped. With a ``year`` only files dated in it by their names are opened. ``out`` is
    as for ``ingest_landing_files``, with paths as file ids.
    """
    files = L.folder_files(spark, folder)
    rows = L.folder_rows(spark, folder, files, year)
    if out:
        ingest_drop(spark, L.folder_contents(files, folder), out, rows)
    return rows.withColumnRenamed("file_id", "path")


def skipped_sources(landing: DataFrame, manifest: DataFrame) -> DataFrame:
    """The sources of a drop that are not usable, with the reason, and the archives that hold none that can be read."""
    skipped = manifest.where(F.col("status") != "ok")
    lost = landing.where(F.lower("path").endswith(".zip")).join(manifest, "file_id", "left_anti").select(
        "file_id", F.lit(None).cast("string").alias("member"), F.lit("unreadable_archive").alias("status"),
        F.array().cast("array<string>").alias("missing"),
    )
    return skipped.unionByName(lost)


def ingest_drop(spark: SparkSession, landing: DataFrame, out: str, rows: DataFrame | None = None) -> None:
    """Append to the manifest, the quarantine and the quote table what they lack of the drop's files.

    Each table is compared with its own content, so a rerun after an
    interrupted one completes it and adds nothing twice. An archive without a
    readable member is quarantined as ``unreadable_archive``.
    """
    manifest = L.file_status(L.landing_sources(landing))
    # One row per skipped source with its reason; plain files keep their bytes.
    quarantine = skipped_sources(landing, manifest).join(landing.select("file_id", "path", "content"), "file_id").select(
        "file_id", "member", "path", "status", "missing",
        F.when(F.col("member").isNull(), F.col("content")).alias("content"),
    )
    rows = L.ingest_rows(L.landing_rows(landing)) if rows is None else rows
    for name, df in (("manifest", manifest), ("quarantine", quarantine), ("quotes", rows)):
        seen = read_if_written(spark, f"{out}/{name}")
        if seen is not None:
            df = df.join(seen.select("file_id").distinct(), "file_id", "left_anti").select(*df.columns)
        df.write.mode("append").parquet(f"{out}/{name}")


def landing_quote_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of unusable values in every usable file and ZIP member of a drop, before it joins the archive."""
    landing = L.read_landing(spark, tables_dir)
    counts = quality_counts(L.ingest_rows(L.landing_rows(landing)), ["file_id", "member"])
    paths = landing.groupBy("file_id").agg(F.min("path").alias("path"))
    return counts.join(paths, "file_id").select(
        "file_id", "member", "path", "rows", "bad_mid", "null_mid", "bad_curve_date", "unknown_type", "null_basis"
    )


def _landing_clean(rows: DataFrame, *kept: str) -> DataFrame:
    """Clean ingested landing rows as archive quotes are cleaned; further columns can be ``kept``."""
    curve_date = C.parse_date("curve_date")
    date = F.when(F.col("has_date"), C.parse_date("date")).otherwise(curve_date)
    return rows.select(
        *kept,
        C.utrim("basis").alias("basis"),
        C.parse_mid("mid").alias("mid"),
        date.alias("date"),
        C.strike_to_moneyness(C.norm_key("type")).alias("moneyness"),
    )


def landing_surfaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly surface cells straight from a drop, with the number of quotes per cell."""
    rows = L.landing_rows(L.read_landing(spark, tables_dir))
    cells = V.monthly_cells(V.surface_rows(_landing_clean(L.usable_rows(rows))))
    return cells.select("basis", "period", "date", "moneyness", "vol", "quotes")


def _ewma_lines(rows: DataFrame, year: str | int) -> DataFrame:
    """HIST/EWMA rows of decoded sources whose name holds a date of the year, dated by it."""
    hit, day = C.year_date_in_name("name", year)
    keep = (
        C.is_csv_name("name")
        & (F.col("nbytes") >= L.MIN_BYTES)
        & F.col("encoding").isin("utf-8", "utf-8-bom")
        & F.col("has_ewma_required")
        & (F.col("fields") <= F.col("header_len"))
        & day.isNotNull()
    )
    df = rows.where(keep).select(
        "file_id",
        "member",
        C.utrim("basis").alias("basis"),
        C.norm_key("type").alias("type"),
        C.norm_key("call_put").alias("call_put"),
        "mid",
        "curve_date",
        day.alias("date"),
        "contract_month",
        "has_contract_month",
    )
    df = df.where((F.col("type") == HIST_TYPE) & (F.col("call_put") == EWMA_SIDE))
    return df.select("*", C.year_text("date").alias("year"), C.month_text("date").alias("month"))


def landing_ewma_extract(
    spark: SparkSession, tables_dir: str, curve: str = DEFAULT_CURVE, year="2025"
) -> DataFrame:
    """One curve's HIST/EWMA rows straight from drops and ZIP members, dated by file name."""
    rows = _ewma_lines(L.landing_rows(L.read_landing(spark, tables_dir)), year)
    return rows.where(F.upper("basis") == curve.upper()).drop("contract_month", "has_contract_month")


def landing_full_run(
    spark: SparkSession,
    tables_dir: str,
    year="2025",
    month=None,
    start: str | None = "2025-03-03",
    end: str | None = "2025-11-28",
    strikes: Sequence[str] = DEFAULT_STRIKES,
    window: int = DEFAULT_WINDOW,
    out: str | None = None,
) -> DataFrame:
    """Surfaces and EWMA series of every curve straight from newly dropped files, for one year, month or date range.

    Each file is decoded once for both. Quotes outside the period drop before any averaging. The folder ``out`` gets both
    extracts, the surfaces, the series report and the list ``skipped`` of unusable files with their reason; without
    ``out`` a work folder is used. Surfaces are dated by Curve_Date and keep the case of names, series are dated by file
    name and pool it.
    """
    out = out or work_dir(spark, "landing-run")
    landing = L.read_landing(spark, tables_dir)
    skipped_sources(landing, L.file_status(L.landing_sources(landing))).write.mode("overwrite").parquet(f"{out}/skipped")
    asked = C.norm_key("type").isin(HIST_TYPE, *(s.strip().upper() for s in strikes)) & (C.utrim("basis") != "")
    lines = stored_once(L.landing_rows(landing).where(asked), "decoded-drop")

    within = C.year_text("date") == str(year) if start is None or end is None else F.col("date").between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"))
    if month is not None:
        within &= C.month_text("date") == f"{int(month):02d}"
    quotes = L.usable_rows(lines).select(
        "file_id", "member", C.utrim("basis").alias("basis"), C.norm_key("type").alias("type"), "call_put", "mid", "contract_month",
        C.computed_once(date=C.parse_date("curve_date")),
    )
    quotes = quotes.where(within & (F.col("type") != HIST_TYPE)).select("*", C.year_text("date").alias("year"), C.month_text("date").alias("month"))
    strike_rows = write_extract(quotes, f"{out}/strike_extract", everything)
    ewma_rows = write_extract(_ewma_lines(lines, year).where(within), f"{out}/ewma_extract", everything)

    placed = strike_rows.select("basis", "date", C.strike_to_moneyness("type").alias("moneyness"), C.parse_mid("mid").alias("mid"))
    cells = stored_once(V.surface_cells(V.surface_rows(placed)), "surface-cells")
    write_surface_tables(cells, f"{out}/surfaces")
    known = ewma_rows.withColumn("mid", C.parse_mid("mid")).where("mid IS NOT NULL").withColumn("basis", F.upper("basis"))
    report = stored_once(series_report(ewma_cells(known), window=window), "series-report")
    write_series_report(report, f"{out}/series", window)
    return surfaces_and_series(cells, report)


def merge_landing_into_archive(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Upsert ingested drops into the archive by file id: a file's rows are replaced whole.

    Without ``out`` the merged table is returned lazily. With ``out`` the archive
    is kept there: the merge adds the drop's new and changed files and takes
    effect in one step, and a rerun changes nothing.
    """
    source = L.ingest_rows(L.landing_rows(L.read_landing(spark, tables_dir)))
    target = read_quotes(spark, tables_dir).select(
        "file_id", F.lit(None).cast("string").alias("member"), *L.INGEST_COLUMNS[2:]
    )
    if not out:
        return merge_by_file(target, source)
    return merge_into_table(spark, out, source, initial=target)


def _archived_surface_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return surface_quotes(read_quotes(spark, tables_dir), file_facts(read_files(spark, tables_dir)))


def _archive_with_cells(spark: SparkSession, tables_dir: str, root: str) -> None:
    """The archive at ``root``, started from the archived quotes unless it exists, with its surface cells by file."""
    rows = read_quotes(spark, tables_dir).select("file_id", F.lit(None).cast("string").alias("member"), *L.INGEST_COLUMNS[2:])
    create_archive(spark, root, rows, cells=file_cells(_archived_surface_rows(spark, tables_dir)))


def _merge_decoded(spark: SparkSession, root: str, landed: DataFrame) -> None:
    """Merge decoded landing rows and their surface cells into the archive at ``root``."""
    cells = V.surface_rows(_landing_clean(landed, "file_id"))
    merge_files(spark, root, landed.select(*L.INGEST_COLUMNS), cells=file_cells(cells))


def refresh_surfaces_from_drop(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Monthly surface cells of every curve after a drop joined the archive, marking the refreshed surfaces.

    A cell is the mean over all its quotes of archive and drop together; archived
    rows of a file that the drop brings again no longer count. With ``out`` the
    merged archive is kept in ``out/archive`` and the cells in ``out/results``:
    further drops add to both, and only the months they touch are summed up again.
    """
    landed = L.usable_rows(L.landing_rows(L.read_landing(spark, tables_dir)))
    if out:
        landed = stored_once(landed, "decoded-drop")
        _archive_with_cells(spark, tables_dir, f"{out}/archive")
        _merge_decoded(spark, f"{out}/archive", landed)
        tables = ResultTables(spark, f"{out}/results")
        refresh_surfaces(spark, f"{out}/archive", tables)
        cells = tables.read("surfaces")
    new = V.surface_rows(_landing_clean(landed))
    if not out:
        columns = ["basis", "date", "moneyness", "mid"]
        kept = _archived_surface_rows(spark, tables_dir).join(landed.select("file_id").distinct(), "file_id", "left_anti")
        cells = V.monthly_cells(kept.select(*columns).unionByName(new.select(*columns)))
    surfaces = new.select(F.col("basis").alias("b"), C.year_month_text("date").alias("p"), F.lit(True).alias("landed")).distinct()
    marked = cells.join(surfaces, F.col("basis").eqNullSafe(F.col("b")) & (F.col("period") == F.col("p")), "left")
    return marked.select("basis", "period", "date", "moneyness", "vol", "quotes", F.coalesce("landed", F.lit(False)).alias("refreshed"))


def surface_change_log(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Merge the dropped files day by day and log every surface cell that each day's drop changed.

    A drop is all files with the same UTC day of arrival. The archive is kept in ``out/archive``, its surfaces and the
    log in ``out/results``. Days that were merged before change nothing. Without ``out`` a work folder is used.
    """
    out = out or work_dir(spark, "surface-changes")
    landing = L.read_landing(spark, tables_dir)
    day = F.to_date(F.to_utc_timestamp("modified_at", F.current_timezone())).alias("day")
    landed = stored_once(L.usable_rows(L.landing_rows(landing)).join(landing.select("file_id", day), "file_id"), "decoded-drops")
    tables = ResultTables(spark, f"{out}/results")
    _archive_with_cells(spark, tables_dir, f"{out}/archive")
    refresh_surfaces(spark, f"{out}/archive", tables)
    for row in landed.select("day").distinct().orderBy("day").collect():
        _merge_decoded(spark, f"{out}/archive", landed.where(F.col("day").eqNullSafe(F.lit(row["day"]))).drop("day"))
        refresh_surfaces(spark, f"{out}/archive", tables, str(row["day"]))
    columns = [*CELL, "old_vol", "old_quotes", "vol", "quotes"]
    if "changes" not in tables.tables:
        return tables.read("surfaces").limit(0).select(F.lit(None).cast("date").alias("drop_date"), *CELL, F.col("vol").alias("old_vol"), F.col("quotes").alias("old_quotes"), "vol", "quotes")
    return tables.read("changes").select(F.col("change").cast("date").alias("drop_date"), *columns)


def remove_resent_files(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Take repeated files out of the archive and correct its surfaces: every monthly cell as it was and as it is.

    Listed '.csv' files are copies of each other if they hold the same lines and all or none have a ``date`` column.
    The one with the smallest id stays. The archive without the others is kept in ``out/archive``, the corrected surfaces
    and the list of removed files in ``out/results``. Without ``out`` a work folder is used.
    """
    out = out or work_dir(spark, "single-files")
    archive = f"{out}/archive"
    facts = file_facts(read_files(spark, tables_dir)).where("csv").select("file_id", "path", "has_date")
    _archive_with_cells(spark, tables_dir, archive)
    tables = ResultTables(spark, f"{out}/results")
    refresh_surfaces(spark, archive, tables)
    files = last_digests(spark, archive).where("lines > 0").join(facts, "file_id")
    first = F.min("file_id").over(Window.partitionBy("lines", "low", "high", "has_date"))
    copies = stored_once(files.withColumn("repeats", first).where("file_id <> repeats"), "repeated-files")
    if "removed" not in tables.tables or not copies.isEmpty():
        # The surfaces as they were are kept, so that a later run still shows what the removal changed.
        tables.replace("before", tables.read("surfaces"), ["period"], everything)
        tables.replace("removed", copies.select("file_id", "path", F.col("lines").alias("rows"), "repeats"), [], everything)
        tables.publish()
    remove_files(spark, archive, tables.read("removed"))
    refresh_surfaces(spark, archive, tables)
    now = tables.read("surfaces")
    was = tables.read("before").select(*[F.col(c).alias(f"_{c}") for c in CELL], F.col("vol").alias("old_vol"), F.col("quotes").alias("old_quotes"))
    same = [now[c].eqNullSafe(was[f"_{c}"]) for c in CELL]
    return now.join(was, same).select(*CELL, "vol", "quotes", "old_vol", (F.col("old_quotes") - F.col("quotes")).alias("removed"))
