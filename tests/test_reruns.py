"""Stored tables after a second run, and drops with files that cannot be read. All inputs are made up for the tests."""

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from volforge.operators.series import add_rolling
from volforge.plans import archive
from volforge.plans import landing as P
from volforge.sinks import tables as K
from volforge.streaming import quotes as streams

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
GOOD = b"Basis,Type,Call/Put,Mid,Curve_Date\nCENTRAL HUB,ATM,CALL,0.5,2025-01-03\n"
LANDING = "file_id long, path string, modified_at timestamp, length long, content binary"


def zipped(data: bytes) -> bytes:
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("a/quotes.csv", data)
    return held.getvalue()


def drop(spark, folder: str, files: list[tuple[str, bytes]]) -> str:
    rows = [(i, path, None, len(data), bytearray(data)) for i, (path, data) in enumerate(files)]
    spark.createDataFrame(rows, LANDING).write.parquet(f"{folder}/landing_files.parquet")
    return folder


def test_a_month_run_again_without_rows_disappears(spark, scratch):
    archive.extract_strikes(spark, TABLES, out=scratch)
    before = K.read_monthly(spark, scratch).where("month <> '03'").count()
    assert K.read_monthly(spark, scratch).count() > before
    assert archive.extract_strikes(spark, TABLES, month="03", strikes=["ATM + $9.00"], out=scratch).count() == 0
    assert K.read_monthly(spark, scratch).count() == K.read_yearly(spark, scratch, 2024).count() == before > 0


def test_another_window_replaces_the_rolling_sheet(spark, scratch):
    for window in (21, 5):
        archive.write_series_report(spark, TABLES, window=window, out=scratch)
    sheets = {r["sheet"] for r in spark.read.parquet(scratch).select("sheet").distinct().collect()}
    assert sheets == {"Original_TS", "Rolling_5D", "Daily_Change"}


def test_a_window_beyond_the_bound_is_an_error(spark):
    grid = spark.range(3).select(F.lit("A").alias("basis"), F.lit("s").alias("series"), F.col("id").alias("date"), F.lit(3).alias("axis_dates"), F.lit(1.0).alias("vol"), F.lit(61).alias("window"))
    with pytest.raises(Exception, match="rolling window outside"):
        add_rolling(grid, window="window").collect()


def test_a_second_ingest_changes_no_table(spark, scratch):
    tables = drop(spark, f"{scratch}/in", [("a.csv", GOOD), ("b.txt", b"note"), ("broken.zip", b"PK not an archive"), ("c.zip", zipped(GOOD))])
    counts = []
    for _ in range(2):
        P.ingest_landing_files(spark, tables, out=f"{scratch}/out")
        counts.append([spark.read.parquet(f"{scratch}/out/{t}").count() for t in ("manifest", "quarantine", "quotes")])
    assert counts == [[3, 2, 2]] * 2
    reasons = {(r["path"], r["status"]) for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()}
    assert reasons == {("b.txt", "not_csv"), ("broken.zip", "unreadable_archive")}


def test_odd_files_do_not_end_the_job(spark, scratch):
    damaged = bytearray(zipped(GOOD * 50))
    damaged[60:70] = bytes(10)
    files = [
        ("good.csv", GOOD),
        ("damaged.zip", bytes(damaged)),
        ("return.csv", GOOD.replace(b"0.5,", b"0.5,\r")),
        ("long.csv", GOOD + b"X" * 200_000 + b",ATM,CALL,1,2025-01-03\n"),
        ("blank.csv", b"\n" + GOOD),
    ]
    found = P.ingest_landing_files(spark, drop(spark, scratch, files)).groupBy("file_id").count().collect()
    assert {r["file_id"]: r["count"] for r in found} == {0: 1, 2: 2, 3: 2}
    status = {r["file_id"]: r["status"] for r in P.file_status_manifest(spark, scratch).collect()}
    assert status == {0: "ok", 1: "too_small", 2: "ok", 3: "ok", 4: "missing_columns"}


def test_a_streamed_drop_without_usable_files_gives_no_rows(spark, scratch):
    tables = drop(spark, f"{scratch}/in", [("note.txt", b"nothing to read here")])
    found = streams.ingest_landing_stream(spark, tables, out=f"{scratch}/out")
    assert found.count() == 0 and isinstance(found.schema["file_id"].dataType, T.LongType)
