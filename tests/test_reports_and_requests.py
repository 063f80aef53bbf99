"""Correlations, contract surfaces, stored and exported reports, drop quality and bulk answers to requests."""

import datetime as dt
import math
import os

from compare import row_diff, spark_rows
from pyspark.sql import functions as F
from volforge.operators.series import change_correlation
from volforge.plans import archive

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_correlation_uses_changes_between_shared_dates(spark):
    days = [dt.datetime(2024, 1, d) for d in (2, 3, 4, 5, 8)]
    # Made-up levels: B lacks the third day, C moves against A, D is flat, E has no day.
    levels = {"A": [1.0, 2.0, 9.0, 4.0, 5.0], "B": [1.0, 3.0, None, 7.0, 9.0], "C": [5.0, 4.0, -3.0, 2.0, 1.0], "D": [1.0] * 5}
    rows = [(c, d, v) for c, values in levels.items() for d, v in zip(days, values) if v is not None]
    curves = spark.createDataFrame([(c,) for c in "ABCDE"], "curve string")
    found = {(r.basis_a, r.basis_b): (r.days, r.correlation) for r in change_correlation(spark.createDataFrame(rows, "curve string, date timestamp_ntz, level double"), curves).collect()}
    assert len(found) == 10 and found["A", "E"] == (0, None) and found["A", "D"] == (5, None)
    assert found["A", "C"][0] == 5 and math.isclose(found["A", "C"][1], -1)
    # Changes of A: 1, 2, 1; of B: 2, 4, 2.
    assert found["A", "B"][0] == 4 and math.isclose(found["A", "B"][1], 1)


def test_contract_surfaces_average_to_the_surface_of_their_quotes(spark):
    key = ["basis", "period", "date", "moneyness"]
    cells = archive.surface_by_contract_month(spark, TABLES).groupBy(*key).agg((F.sum(F.col("vol") * F.col("quotes")) / F.sum("quotes")).alias("vol"))
    whole = archive.surface_input(spark, TABLES).where("contract_month is not null").groupBy("basis", F.date_format("date", "yyyy-MM"), "date", "moneyness").agg(F.avg("mid"))
    assert row_diff(spark_rows(cells), spark_rows(whole)) is None


def test_a_reloaded_report_is_the_last_one_stored(spark, scratch):
    found = archive.reload_series_report(spark, TABLES, out=f"{scratch}/reports")
    wanted = archive.series_all_curves(spark, TABLES).where("basis = 'CENTRAL HUB'").withColumn("window", F.lit(21))
    assert row_diff(spark_rows(found), spark_rows(wanted.select(*found.columns))) is None
    assert spark.read.parquet(f"{scratch}/reports").select("sheet").distinct().count() == 3


def test_exported_sheets_hold_the_report(spark, scratch):
    for _ in range(2):
        manifest = archive.series_report_export(spark, TABLES, out=f"{scratch}/export")
    report = archive.series_all_curves(spark, TABLES).groupBy("basis").agg(F.count("*"), F.count("vol"), F.count("rolling_mean"), F.count("daily_change"))
    wanted = [(b, sheet, n, filled) for b, n, *counts in report.collect() for sheet, filled in zip(("Original_TS", "Rolling_21D", "Daily_Change"), counts)]
    assert sorted(map(tuple, manifest.collect())) == sorted(wanted)
    files = [name for _, _, names in os.walk(f"{scratch}/export/sheets") for name in names if name.endswith(".csv.gz")]
    assert len(files) == len(wanted)


def submitted(spark, scratch, kind, *asked):
    """The stored quotes with made-up requests: (id, curve, year, month, start, end, window)."""
    for name in ("vol_quotes", "quote_files", "curves"):
        os.symlink(f"{TABLES}/{name}.parquet", f"{scratch}/{name}.parquet")
    rows = [(i, dt.datetime(2025, 1, 1), kind, curve, year, month, None, start, end, window) for i, curve, year, month, start, end, window in asked]
    schema = "request_id long, submitted_at timestamp, kind string, basis string, year int, month string, strikes array<string>, start_date string, end_date string, rolling_window int"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/run_requests.parquet")
    return str(scratch)


def most_quoted(spark):
    """The curve, year and month with the most EWMA quotes."""
    rows = archive.ewma_extract_all_curves(spark, TABLES).where("try_cast(mid as double) > 0")
    best = rows.groupBy(F.upper("basis"), "year", "month").count().orderBy(F.desc("count"), "year", "month").first()
    return best[0], int(best[1]), best[2]
