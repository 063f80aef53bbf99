"""Jobs that look at all curves of the catalog side by side, and at the order of dates in their files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volforge.functions import columns as C
from volforge.functions.ladder import CATALOG_YEARS
from volforge.operators import catalog as G
from volforge.operators.clean import clean_quotes, usable_quotes
from volforge.operators.dating import month_first_dates, slash_date_orders
from volforge.operators.surface import monthly_cells
from volforge.plans.archive import ewma_extract_all_curves, surface_input
from volforge.session import stored_once
from volforge.sinks.tables import write_partitioned
from volforge.sources.archive import file_facts, read_files, read_quotes, read_table


def surfaces_by_catalog_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly surfaces of every catalog curve whatever the case of its name, beside what an exact match keeps of them."""
    return G.catalog_cells(surface_input(spark, tables_dir), read_table(spark, tables_dir, "curves"))


def filled_surfaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly surfaces of all curves with the holes between quoted levels filled in, to be drawn without gaps."""
    return G.fill_levels(monthly_cells(surface_input(spark, tables_dir).where("basis <> ''")))


def atm_term_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At-the-money volatility of every curve by months to delivery."""
    return G.term_structure(surface_input(spark, tables_dir).where("moneyness = 0"))


def implied_vs_ewma(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At-the-money implied volatility of each catalog curve and day against the EWMA volatility known on that day."""
    names = read_table(spark, tables_dir, "curves").select(F.upper("basis").alias("basis")).distinct()

    def daily(rows, name):
        return rows.groupBy(F.upper("basis").alias("basis"), F.to_date("date").alias("date")).agg(F.avg("mid").alias(name))

    implied = daily(surface_input(spark, tables_dir).where("moneyness = 0"), "implied").join(names, "basis", "left_semi")
    ewma = ewma_extract_all_curves(spark, tables_dir).withColumn("mid", C.parse_mid("mid")).where("mid IS NOT NULL")
    return G.latest_known(implied, daily(ewma, "ewma"))


def archive_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches in which a catalog curve has no quotes although others do, so that missing files can be asked for."""
    curves = read_table(spark, tables_dir, "curves")
    clean = usable_quotes(clean_quotes(read_quotes(spark, tables_dir), file_facts(read_files(spark, tables_dir))))
    quoted = clean.where(F.year("date").isin(*CATALOG_YEARS)).select(F.upper("basis").alias("_key"), F.to_date("date").alias("day")).distinct()
    days = quoted.join(curves.select("curve_id", F.upper("basis").alias("_key")), "_key").select("curve_id", "day")
    return G.quote_gaps(stored_once(days, "quote-days"), curves)


def date_quotes_by_file_order(quotes: DataFrame, files: DataFrame, out: str) -> DataFrame:
    """Find each file's order of month and day, and write its cleaned quotes dated in that order to ``out``.

    Returns the orders found. Where a file's order is unclear, its dates are read month first.
    """
    orders = stored_once(slash_date_orders(quotes, files), "date-orders")
    write_partitioned(clean_quotes(month_first_dates(quotes, orders), file_facts(files)), out, ["year", "month"])
    return orders
