"""The quote archive: raw quote lines plus the listing of the files they came from.

``vol_quotes`` holds one row per data line of an archived CSV file, already
aligned by that file's own header; ``quote_files`` lists the files with their
header cells. Everything a query needs to know about a file (its name, whether
its header has a ``date`` or ``Contract_Month`` column, the date in its name)
is derived here once as ``file_facts`` and joined to the quotes by ``file_id``.
The listing is one row per file, so it is far smaller than the quotes; the join
is left to Spark, which broadcasts it while its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles by ``file_id`` beyond.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volforge.functions import columns as C
from volforge.functions.ladder import REQUIRED_COLUMNS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quote lines."""
    return read_table(spark, tables_dir, "vol_quotes")


def read_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quote_files")


def _has_all(header: Column, names) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & F.coalesce(F.array_contains(header, n), F.lit(False))
    return cond


def file_facts(files: DataFrame) -> DataFrame:
    """One row per listed file with the flags the readers decide on.

    * ``name``: base name; ``csv``: it ends in '.csv' (case-sensitive).
    * ``header_clean``: names trimmed and U+200B removed; ``header_trim``: trimmed only.
    * ``has_date`` / ``has_contract_month``: the cleaned header has that column.
    * ``strict_required``: the trimmed-only header has Basis, Type and Curve_Date.
    * ``clean_required``: the cleaned header has Basis, Type and Curve_Date.
    * ``ewma_required``: the cleaned header has Basis, Type and Call/Put.
    """
    name = C.base_name("path")
    clean = C.clean_header("header")
    trimmed = C.trim_header("header")
    return files.select(
        "file_id",
        "path",
        name.alias("name"),
        C.is_csv_name(name).alias("csv"),
        clean.alias("header_clean"),
        _has_all(clean, ["date"]).alias("has_date"),
        _has_all(clean, ["Contract_Month"]).alias("has_contract_month"),
        _has_all(trimmed, REQUIRED_COLUMNS).alias("strict_required"),
        _has_all(clean, REQUIRED_COLUMNS).alias("clean_required"),
        _has_all(clean, ["Basis", "Type", "Call/Put"]).alias("ewma_required"),
    )


def year_dated_files(facts: DataFrame, years) -> DataFrame:
    """Files dated by the first '{year}MMDD' in their name, one row per (file, year).

    Every 8-digit window of the name is listed with its position (overlapping
    windows included, via a look-ahead), windows of the asked years are kept,
    and the leftmost one per file and year wins; a name matching several years
    yields one row per year. ``file_date`` is null when that window is no real
    date; ``year_month`` is 'yyyy-MM' from its digits even then. This works on
    the file listing only, with one pattern whatever the number of years.
    """
    years = [f"{int(y):04d}" for y in years]
    windows = F.regexp_extract_all(F.col("name"), F.lit(r"(?=([0-9]{8}))"), 1)
    hits = (
        facts.select("file_id", "path", "has_contract_month", F.posexplode(windows).alias("pos", "hit"))
        .withColumn("year", F.substring("hit", 1, 4))
        .where(F.col("year").isin(years))
        .groupBy("file_id", "path", "has_contract_month", "year")
        .agg(F.min_by("hit", "pos").alias("hit"))
    )
    day = F.try_make_timestamp_ntz(
        F.substring("hit", 1, 4).try_cast("int"),
        F.substring("hit", 5, 2).try_cast("int"),
        F.substring("hit", 7, 2).try_cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit(0).cast("decimal(16,6)"),
    )
    return hits.select(
        "file_id",
        "path",
        "has_contract_month",
        "year",
        F.concat(F.substring("hit", 1, 4), F.lit("-"), F.substring("hit", 5, 2)).alias("year_month"),
        day.alias("file_date"),
    )


def union_quotes(*frames: DataFrame) -> DataFrame:
    """UNION ALL by column name; a column missing from one input is null for its rows."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
