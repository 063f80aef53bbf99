"""Written outputs (partitions, reruns, names) and properties of the physical plans."""

import glob
import gzip
import os

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from volforge.plans import archive
from volforge.sinks import tables as K
from volforge.streaming import quotes as streams


def folders(path):
    return sorted(d for d in os.listdir(path) if "=" in d)


def test_exported_surface_tables_and_their_list(spark, scratch):
    tables = data_dir("sf0.001")
    manifest = archive.surface_table_export(spark, tables, scratch).collect()
    stored = K.read_surface_tables(spark, scratch).groupBy("basis", "period_kind", "period").agg(F.count_distinct("date").alias("rows"), F.count("*").alias("filled"))
    assert {(r.basis, r.period_kind, r.period, r.rows, r.filled) for r in manifest} == set(map(tuple, stored.collect()))
    assert any(r.name == "CENTRAL_HUB_2024_YEARLY_surface" and r.header[0] == "date" for r in manifest)


def test_series_report_sheets_partitioned_by_curve_and_sheet(spark, scratch):
    tables = data_dir("sf0.01")
    out = f"{scratch}/report"
    report = archive.contract_time_series(spark, tables, out=out)
    assert folders(f"{out}/basis=CENTRAL HUB") == ["kind=change", "kind=original", "kind=rolling"]
    sheets = spark.read.parquet(out)
    assert {r["sheet"] for r in sheets.select("sheet").distinct().collect()} == {"Daily_Change", "Original_TS", "Rolling_21D"}
    assert sheets.count() == 3 * report.count()


def test_export_names_and_manifest(spark, scratch):
    tables = data_dir("sf0.01")
    out = f"{scratch}/export"
    manifest = {r.name: (r.kind, r.rows) for r in archive.export_results(spark, tables, out=out).collect()}
    surfaces = {n for n, (k, _) in manifest.items() if k == "surface"}
    assert "CENTRAL_HUB_2024_YEARLY_surface" in surfaces
    assert all(n.startswith("CENTRAL_HUB_2024") for n in surfaces)
    series = [n for n, (k, _) in manifest.items() if k == "series"]
    assert len(series) <= 1 and all(n.endswith("_CENTRAL HUB_combined_time_series") for n in series)
    written = spark.read.option("header", True).csv(f"{out}/surfaces")
    assert {r.name for r in written.select("name").distinct().collect()} == surfaces


def plan_text(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_reloading_one_surface_prunes_partitions(spark, scratch, capsys):
    tables = data_dir("sf0.001")
    root = f"{scratch}/cells"
    K.write_surface_cells(archive.surface_cells_for_all(spark, tables), root)
    df = K.read_surface(spark, root, "CENTRAL HUB", "month", "2024-03")
    plan = plan_text(df, capsys)
    assert "PartitionFilters: [" in plan and "CENTRAL HUB" in plan.split("PartitionFilters")[1]
    assert dict(df.dtypes)["period"] == "string"


@pytest.mark.parametrize(
    "job",
    [archive.clean_quotes, archive.surfaces_all_curves, archive.series_all_curves, archive.contract_series_all_curves],
)
def test_archive_jobs_stay_in_the_jvm(spark, job, capsys):
    plan = plan_text(job(spark, data_dir("sf0.001")), capsys)
    assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan


def test_scans_read_only_needed_columns(spark, capsys):
    plan = plan_text(archive.surfaces_all_curves(spark, data_dir("sf0.001")), capsys)
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("comment" not in s for s in schemas)


def test_aggregating_stream_restarts_to_the_same_result(spark, scratch):
    tables = data_dir("sf0.001")
    out = f"{scratch}/daily"
    first = sorted(map(tuple, streams.daily_series_stream(spark, tables, out=out).collect()), key=str)
    again = sorted(map(tuple, streams.daily_series_stream(spark, tables, out=out).collect()), key=str)
    assert first == again and first


def test_aggregating_streams_without_matching_rows(spark, scratch):
    for name in ("vol_quotes", "quote_files"):
        rows = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        (rows.limit(0) if name == "vol_quotes" else rows).write.parquet(f"{scratch}/{name}.parquet")
    for job in (streams.daily_series_stream, streams.surface_cells_stream):
        found = job(spark, scratch)
        assert found.count() == 0 and dict(found.dtypes)["quotes"] == "bigint"


def test_stored_months_are_read_back_as_text(spark, scratch):
    from volforge.operators.extract import month_buckets

    tables = data_dir("sf0.01")
    df = archive.extract_strikes(spark, tables, out=scratch)
    back = K.read_monthly(spark, scratch, year=2024)
    assert back.count() == df.count()
    assert {r.month for r in back.select("month").distinct().collect()} == {
        r.month for r in month_buckets(df).collect()
    }
    assert dict(back.dtypes)["month"] == "string"


def test_union_by_name_and_contract_labels(spark):
    import datetime as dt

    from volforge.functions import columns as C
    from volforge.sources.archive import union_quotes

    a = spark.createDataFrame([("X", "0.5")], "basis string, mid string")
    b = spark.createDataFrame([("0.7", "Y", "c")], "mid string, basis string, comment string")
    got = sorted(tuple(r) for r in union_quotes(a, b).collect())
    assert got == [("X", "0.5", None), ("Y", "0.7", "c")]
    df = spark.createDataFrame([("Mar-25", dt.datetime(2025, 3, 1)), (None, None)], "t string, d timestamp_ntz")
    assert [tuple(r) for r in df.select(C.contract_label("t"), C.contract_label("d", is_date=True)).collect()] == [
        ("Mar-25", "2025-03"), ("Unknown", "Unknown")
    ]


@pytest.mark.parametrize("job", [streams.daily_series_stream, streams.surface_cells_stream])
def test_waiting_files_are_one_batch_and_late_ones_update_it(spark, scratch, job):
    source = data_dir("sf0.001")
    spark.read.parquet(f"{source}/quote_files.parquet").write.parquet(f"{scratch}/quote_files.parquet")
    early, late = spark.read.parquet(f"{source}/vol_quotes.parquet").randomSplit([0.8, 0.2], seed=1)
    early.repartition(5).write.parquet(f"{scratch}/vol_quotes.parquet")
    batches = lambda: {r["batch_id"] for r in spark.read.parquet(f"{scratch}/out/updates").select("batch_id").distinct().collect()}
    job(spark, scratch, out=f"{scratch}/out")
    assert batches() == {0}
    late.repartition(3).write.mode("append").parquet(f"{scratch}/vol_quotes.parquet")
    found, whole = ({str(r[:-2]): (r["vol"], r["quotes"]) for r in df.collect()} for df in (job(spark, scratch, out=f"{scratch}/out"), job(spark, source)))
    assert found.keys() == whole.keys() and all(found[k] == pytest.approx(whole[k]) for k in whole)
    assert batches() == {0, 1}
