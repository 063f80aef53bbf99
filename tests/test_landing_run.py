"""The full run over dropped files: surfaces and series by hand for a few invented quotes, packed or not."""

import datetime as dt
import io
import zipfile

import pytest

from compare import row_diff, spark_rows
from volforge.plans.landing import landing_full_run

HEADER = "Basis,Type,Call/Put,Mid,Curve_Date,Contract_Month\n"
FILES = {
    "vols_20250310.csv": HEADER + "Gulf Pool,atm,CALL,0.4,2025-03-10,2025-05\nGulf Pool,ATM,PUT,0.6,3/10/2025,2025-05\n"
    "GULF POOL,HIST,EWMA,0.3,2020-01-01,2025-05\ngulf pool,HIST,EWMA,0.5,,2025-05\nGULF POOL,HIST,EWMA,bad,,2025-05\n",
    "vols_20250311.csv": HEADER + "GULF POOL,HIST,EWMA,0.6,,2025-05\n ,ATM,CALL,0.9,2025-03-11,2025-05\nGULF POOL,ATM + $1.00,CALL,0.9,2025-03-11,\n",
    "vols_20250102.csv": HEADER + "GULF POOL,HIST,EWMA,9,,2025-05\nGULF POOL,ATM,CALL,9,2025-01-02,\n",  # outside the range
    "plain_20250312.csv": "Basis,Type,Call/Put,Mid,Curve_Date\nBAYSIDE,HIST,EWMA,0.7,2025-03-12\nBAYSIDE,ATM - $1.00,PUT,0.2,2025-03-12\n",
    "broken_20250312.csv": "Type,Call/Put,Mid\nATM,CALL,0.1\n",
}


def day(n):
    return dt.datetime(2025, 3, n)


WANTED = [
    ("surface", "Gulf Pool", "month", "2025-03", day(10), 0.0, None, 0.5, None, None),
    ("surface", "Gulf Pool", "year", "2025", day(10), 0.0, None, 0.5, None, None),
    ("surface", "BAYSIDE", "month", "2025-03", day(12), -1.0, None, 0.2, None, None),
    ("surface", "BAYSIDE", "year", "2025", day(12), -1.0, None, 0.2, None, None),
    ("series", "GULF POOL", None, None, day(10), None, "2025-05", 0.4, None, None),
    ("series", "GULF POOL", None, None, day(11), None, "2025-05", 0.6, 0.5, None),
    ("series", "BAYSIDE", None, None, day(12), None, "EWMA_Volatility", 0.7, 0.7, None),
]


def drop_of(spark, folder, packed):
    files = {f"in/{name}": text.encode() for name, text in FILES.items()}
    if packed:
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w") as archive:
            for name, text in FILES.items():
                archive.writestr(name, text)
        files = {"in/all.zip": out.getvalue()}
    rows = [(i, path, day(20), len(data), data) for i, (path, data) in enumerate(files.items())]
    schema = "file_id long, path string, modified_at timestamp, length long, content binary"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/landing_files.parquet")
    return folder


@pytest.mark.parametrize("packed", [False, True])
def test_surfaces_and_series_of_a_drop(spark, scratch, packed):
    tables = drop_of(spark, scratch, packed)
    assert row_diff(spark_rows(landing_full_run(spark, tables, out=f"{scratch}/out")), WANTED) is None
    skipped = spark.read.parquet(f"{scratch}/out/skipped").collect()
    assert [(r["status"], r["missing"]) for r in skipped] == [("missing_columns", ["Basis", "Curve_Date"])]
    april = landing_full_run(spark, tables, month=4, out=f"{scratch}/out")
    assert april.count() == 0
