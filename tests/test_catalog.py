"""Date orders found by file, date layouts, and surfaces that ignore the case of a curve's name."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import data_dir, row_diff, spark_rows
from volforge.functions import columns as C
from volforge.operators.dating import month_first_dates, slash_date_orders
from volforge.plans import archive
from volforge.plans.catalog import date_quotes_by_file_order, surfaces_by_catalog_curve

FILES = [
    (1, "a/quotes_20240305.csv"),
    (2, "a/quotes_20240305 (1).csv"),
    (3, "b/notes.csv"),
    (4, "b/quotes_20240503.csv"),
    (5, "b/no slash 20240503.csv"),
    (6, "b/junk 20249999.csv"),
]
LINES = [
    (1, "13/02/2024"), (1, " 03/04/2024 "), (1, "05/05/2024"),
    (2, "02/13/2024"), (2, "2/13/2024"), (2, "99/99/2024"),
    (3, "03/04/2024"),
    (4, "03/05/2024"), (4, "03/05/2024"),
    (5, "2024-05-03"), (5, None),
    (6, "03/04/2024"),
    (9, "13/02/2024"),  # of a file that is not listed
]


@pytest.fixture(scope="module")
def tables(spark):
    header = F.array(*[F.lit(h) for h in ("Basis", "Type", "Call/Put", "Mid", "Curve_Date")])
    files = spark.createDataFrame(FILES, "file_id long, path string").withColumn("header", header)
    quotes = spark.createDataFrame(LINES, "file_id long, curve_date string")
    for name in ("basis", "type", "call_put", "mid", "date", "contract_month", "comment"):
        quotes = quotes.withColumn(name, F.lit(None).cast("string"))
    return quotes, files


def test_each_file_decides_its_own_order(tables):
    found = {r[0]: tuple(r)[1:] for r in slash_date_orders(*tables).collect()}
    assert found == {
        1: (3, 2, 3, "day_first", 2),
        2: (3, 2, 0, "month_first", 0),
        3: (1, 1, 1, "unclear", 0),
        4: (2, 2, 2, "day_first", 2),
        6: (1, 1, 1, "unclear", 0),
    }


def test_quotes_are_dated_in_their_files_order(spark, tables, scratch):
    date_quotes_by_file_order(*tables, f"{scratch}/dated")
    rows = spark.read.parquet(f"{scratch}/dated").where("date IS NOT NULL").collect()
    days = sorted((r["file_id"], r["date"].date()) for r in rows)
    assert days == [
        (1, dt.date(2024, 2, 13)), (1, dt.date(2024, 4, 3)), (1, dt.date(2024, 5, 5)),
        (2, dt.date(2024, 2, 13)), (2, dt.date(2024, 2, 13)),
        (3, dt.date(2024, 3, 4)), (4, dt.date(2024, 5, 3)), (4, dt.date(2024, 5, 3)),
        (5, dt.date(2024, 5, 3)), (6, dt.date(2024, 3, 4)),
    ]


def test_swapping_all_dates_exchanges_the_orders(tables):
    quotes, files = tables
    swapped = quotes.withColumn("curve_date", F.regexp_replace(C.utrim("curve_date"), C.SLASH_DATE, "$2/$1/$3"))
    other = {"day_first": "month_first", "month_first": "day_first", "unclear": "unclear"}
    before = {r["file_id"]: other[r["date_order"]] for r in slash_date_orders(quotes, files).collect()}
    assert {r["file_id"]: r["date_order"] for r in slash_date_orders(swapped, files).collect()} == before
    assert month_first_dates(quotes, slash_date_orders(quotes, files)).count() == len(LINES)


def test_date_layouts_are_tried_in_order(spark):
    texts = spark.createDataFrame([("03/04/2024",), ("13/04/2024",), ("04/13/2024",), ("20240403",)], "t string")

    def read(*layouts):
        return [r[0] and r[0].date().isoformat() for r in texts.select(C.parse_date("t", layouts)).collect()]

    assert read(*C.DATE_LAYOUTS) == ["2024-03-04", None, "2024-04-13", "2024-04-03"]
    assert read("d/M/yyyy") == ["2024-04-03", "2024-04-13", None, None]
    assert read("d/M/yyyy", "M/d/yyyy") == ["2024-04-03", "2024-04-13", "2024-04-13", None]
    with pytest.raises(ValueError, match="date layouts"):
        read("yy")


def test_surfaces_can_pool_the_spellings_of_a_curve(spark):
    tables = data_dir("sf0.001")
    pooled = archive.vol_surfaces(spark, tables, archive.DEFAULT_CURVE, ignore_case=True).where("period_kind = 'month'")
    cells = surfaces_by_catalog_curve(spark, tables).where(F.col("basis") == archive.DEFAULT_CURVE)
    assert cells.where("exact_quotes < quotes").count() > 0
    keys = ["basis", "period", "date", "moneyness", "vol"]
    assert row_diff(spark_rows(pooled.select(keys)), spark_rows(cells.select(keys))) is None
