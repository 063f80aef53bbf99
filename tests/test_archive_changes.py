"""Changes between days, repeated files and the yearly table after a rerun."""

import collections
import os

from pyspark.sql import functions as F

from volforge.functions.ladder import LADDER_LABELS
from volforge.plans import archive

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_changes_add_up_to_the_last_value_less_the_first(spark):
    cells = archive.surface_day_over_day(spark, TABLES)
    sums = cells.groupBy("basis", "moneyness").agg(
        F.coalesce(F.sum("change"), F.lit(0.0)).alias("change"), (F.max_by("vol", "date") - F.min_by("vol", "date")).alias("whole"), F.count_if(F.col("prev_date").isNull()).alias("first")
    )
    assert sums.count() > 0 and sums.where("abs(change - whole) > 1e-9 or first != 1").isEmpty()


def test_the_year_holds_the_month_that_ran_again(spark):
    bases = [r["basis"] for r in spark.read.parquet(f"{TABLES}/curves.parquet").collect()]
    key = lambda rows: collections.Counter((r["file_id"], r["type"], r["mid"], r["date"], r["month"]) for r in rows)
    eight, all_labels = (archive.extract_strikes(spark, TABLES, bases, strikes=s) for s in (LADDER_LABELS[:8], LADDER_LABELS))
    expected = key(eight.where("month != '03'").collect()) + key(all_labels.where("month = '03'").collect())
    assert key(archive.yearly_from_stored_months(spark, TABLES).collect()) == expected
