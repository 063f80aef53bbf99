"""A hand-written quote file run through the extracts, the surfaces and the mesh."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from volforge.plans import archive

# Invented quotes of one daily file, as its CSV lines read by header.
LINES = [
    ("NYMEX", "ATM", "Call", "0.25", "2024-01-02", "2024-03"),
    ("NYMEX", " atm ", "Put", "0.75", "2024-01-02", "2024-04"),
    ("NYMEX", "ATM - $0.25", "Put", "0.625", "2024-01-03", "2024-03"),
    ("NYMEX", "ATM + $0.25", "Call", "bad", "2024-01-04", "2024-03"),
    ("nymex", "ATM", "Call", "9.0", "2024-01-02", "2024-03"),
    ("NYMEX", "ATM + $2.00", "Call", "0.875", "2024-01-02", "2024-03"),
    ("NYMEX", "ATM", "Call", "0.5", "not a date", "2024-03"),
    ("HSC", "ATM", "Call", "0.375", "2024-01-02", "2024-03"),
    ("NYMEX", "hist", "ewma", "0.5", "2024-01-02", "2024-03"),
]


@pytest.fixture
def tables(spark, scratch):
    quotes = spark.createDataFrame(
        [(1, *line, None, None) for line in LINES],
        "file_id long, basis string, type string, call_put string, mid string, curve_date string, "
        "contract_month string, date string, comment string",
    ).select("file_id", "basis", "type", "call_put", "mid", "curve_date", "date", "contract_month", "comment")
    quotes.write.parquet(f"{scratch}/vol_quotes.parquet")
    files = spark.createDataFrame(
        [(1, "drop/2024/vols_20240105.csv", 400, dt.datetime(2024, 1, 5, 18),
          ["Basis", "Type", "Call/Put", "Mid", "Curve_Date", "Contract_Month"])],
        "file_id long, path string, size_bytes long, modified_at timestamp, header array<string>",
    )
    files.write.parquet(f"{scratch}/quote_files.parquet")
    return scratch


def test_strike_extract_keeps_the_first_five_lines(spark, tables):
    got = archive.extract_strikes(spark, tables, curves=["NYMEX"]).orderBy("type", "call_put", "mid").collect()
    assert sorted((r.basis, r.type, r.call_put, r.mid) for r in got) == sorted([
        ("NYMEX", "ATM", "Call", "0.25"),
        ("NYMEX", "ATM", "Put", "0.75"),
        ("NYMEX", "ATM - $0.25", "Put", "0.625"),
        ("NYMEX", "ATM + $0.25", "Call", "bad"),
        ("nymex", "ATM", "Call", "9.0"),
    ])


def test_surfaces_of_the_extract(spark, tables):
    run = archive.full_analysis_run(spark, tables, curve="NYMEX").where(F.col("output") == "surface")
    cells = {(r.period_kind, r.period, r.date, r.moneyness): r.vol for r in run.collect()}
    day2, day3 = dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)
    assert cells == {
        ("month", "2024-01", day2, 0.0): pytest.approx(0.5),
        ("month", "2024-01", day3, -0.25): pytest.approx(0.625),
        ("year", "2024", day2, 0.0): pytest.approx(0.5),
        ("year", "2024", day3, -0.25): pytest.approx(0.625),
    }


def test_mesh_has_four_points_two_of_them_empty(spark, tables):
    mesh = archive.surface_mesh(spark, tables, curve="NYMEX").where(F.col("period_kind") == "month").collect()
    assert len(mesh) == 6  # the whole archive: 3 levels (incl. +2.00) x 2 days
    assert {r.date_ordinal for r in mesh} == {738887, 738888}
    assert sum(r.vol is None for r in mesh) == 3


def test_ewma_extract_dates_rows_by_the_file_name(spark, tables):
    got = archive.extract_ewma(spark, tables, curve="NYMEX").collect()
    assert [(r.type, r.call_put, r.date, r.curve_date, r.month) for r in got] == [
        ("HIST", "EWMA", dt.datetime(2024, 1, 5), "2024-01-02", "01")
    ]
