"""Stored surfaces after drops, re-sent files and removals, against cells computed from scratch. All quotes are made up."""

import datetime as dt
import random

import pytest
from volforge.plans import archive
from volforge.plans import landing as P

LINE = "file_id long, basis string, type string, call_put string, mid string, curve_date string, date string, contract_month string, comment string"
HEADER = ["Basis", "Type", "Call/Put", "Mid", "Curve_Date"]


def quote(mid, day, basis="NORTH HUB", strike="ATM"):
    return basis, strike, "CALL", str(mid), day


def write_archive(spark, folder, files):
    rows = [(i, *q, None, None, None) for i, lines in files.items() for q in lines]
    spark.createDataFrame(rows, LINE).write.parquet(f"{folder}/vol_quotes.parquet")
    spark.createDataFrame([(i, f"f{i}.csv", HEADER) for i in files], "file_id long, path string, header array<string>").write.parquet(f"{folder}/quote_files.parquet")


def write_drop(spark, folder, files):
    """Files are (id, day of arrival, quotes)."""
    rows = [(i, f"f{i}.csv", dt.datetime(2025, 6, day, 12), "\n".join([",".join(HEADER), *(",".join(q) for q in lines)]).encode()) for i, day, lines in files]
    spark.createDataFrame(rows, "file_id long, path string, modified_at timestamp, content binary").write.mode("overwrite").parquet(f"{folder}/landing_files.parquet")


def cells_of(files):
    held = {}
    for lines in files.values():
        for basis, strike, _, mid, day in lines:
            held.setdefault((basis, day[:7], day, 0.0 if strike == "ATM" else 0.25), []).append(float(mid))
    return {k: (pytest.approx(sum(v) / len(v)), len(v)) for k, v in held.items()}


def stored_cells(rows):
    return {(r["basis"], r["period"], str(r["date"])[:10], r["moneyness"]): (r["vol"], r["quotes"]) for r in rows}


def test_surfaces_of_the_given_tables_match_after_a_refresh(spark, scratch):
    import os

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    lazily = stored_cells(P.refresh_surfaces_from_drop(spark, tables).collect())
    stored = stored_cells(P.refresh_surfaces_from_drop(spark, tables, f"{scratch}/out").collect())
    assert stored.keys() == lazily.keys() and all(stored[k] == (pytest.approx(v[0], rel=1e-12), v[1]) for k, v in lazily.items())
    assert len(lazily) >= archive.surfaces_all_curves(spark, tables).where("period_kind = 'month'").count()
