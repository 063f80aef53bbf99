"""Upsert of quote rows by file: every file id in the source replaces all its target rows.

A stored archive is a folder of three tables, to which every merge adds one load:

* ``rows``: the quote rows, partitioned by load;
* ``files``: one row per file of a load, with a digest of its lines and the
  load whose rows it replaces, if any;
* ``loads``: one row per finished load.

The row in ``loads`` is written last, and readers ignore loads that have none.
A merge therefore takes effect in one step, an interrupted one leaves the
archive as it was, and stored rows are never rewritten. Files whose lines are
stored already are left out, so merging a source again adds nothing. One merge
may run at a time. Further tables with a ``file_id`` can be kept beside the rows;
they change together with them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volforge.session import read_if_written

DIGEST = ["lines", "low", "high"]


def file_digests(quotes: DataFrame) -> DataFrame:
    """Per file its number of ``lines`` and two sums of line hashes, whatever the order of its lines.

    The upper and lower halves of the hashes are summed as whole numbers, which is faster than decimals and exact for
    files of up to two billion lines.
    """
    cells = [x for c in quotes.columns if c != "file_id" for x in (F.col(c), F.col(c).isNull())]
    digest = lambda salt: F.xxhash64(F.lit(salt), *cells)
    upper = lambda salt: F.sum(F.shiftright(digest(salt), 32)).cast("decimal(19,0)") * F.lit(2**32).cast("decimal(10,0)")
    total = lambda salt: (upper(salt) + F.sum(digest(salt).bitwiseAND(F.lit(2**32 - 1)))).cast("decimal(30,0)")
    return quotes.groupBy("file_id").agg(F.count("*").alias("lines"), total(1).alias("low"), total(2).alias("high"))


def merge_by_file(target: DataFrame, source: DataFrame) -> DataFrame:
    """Target rows of files absent from the source, plus all source rows."""
    ids = source.select("file_id").distinct()
    return target.join(ids, "file_id", "left_anti").unionByName(source)


def finished(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    """A table of the archive with the ``load`` of each row; loads that did not finish are left out."""
    # One row per merge, so the list of loads is small enough to broadcast.
    loads = F.broadcast(spark.read.parquet(f"{root}/loads"))
    reader = spark.read.schema(f"{schema}, load string") if schema else spark.read
    return reader.parquet(f"{root}/{name}").join(loads, "load", "left_semi")


def read_archive(spark: SparkSession, root: str, name: str = "rows", schema: str | None = None) -> DataFrame:
    """The quote rows of the archive at ``root``, or a table kept beside them, each file as its last load brought it."""
    replaced = finished(spark, root, "files").where(F.col("replaces").isNotNull())
    replaced = replaced.select("file_id", F.col("replaces").alias("load"))
    return finished(spark, root, name, schema).join(replaced, ["file_id", "load"], "left_anti").drop("load")


def last_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every file's last load and the digest of its lines; files without lines were removed."""
    # Load names sort by number, so a file's last load has the greatest name.
    latest = F.max(F.struct("load", *DIGEST)).alias("last")
    return finished(spark, root, "files").groupBy("file_id").agg(latest).select("file_id", "last.*")


def _add_load(spark: SparkSession, root: str, files: DataFrame, tables: dict[str, DataFrame]) -> None:
    """Store a load's list of ``files`` and their rows of each table, then declare the load finished. Without files there is no load."""
    known = read_if_written(spark, f"{root}/loads")
    load = f"load{1 if known is None else known.count() + 1:08d}-{uuid.uuid4().hex[:12]}"
    files.write.parquet(f"{root}/files/load={load}")
    if known is not None:
        files = spark.read.schema(files.schema).parquet(f"{root}/files/load={load}").select("file_id")
        if files.isEmpty():
            return
        tables = {name: df.join(files, "file_id", "left_semi") for name, df in tables.items()}
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}/load={load}")
    spark.createDataFrame([(load,)], "load string").coalesce(1).write.mode("append").parquet(f"{root}/loads")


def create_archive(spark: SparkSession, root: str, rows: DataFrame, **beside: DataFrame) -> None:
    """Start an archive with ``rows``, and with further tables by ``file_id``, unless there is one already."""
    if read_if_written(spark, f"{root}/loads") is None:
        _add_load(spark, root, file_digests(rows).withColumn("replaces", F.lit(None).cast("string")), {"rows": rows, **beside})


def merge_files(spark: SparkSession, root: str, rows: DataFrame, **beside: DataFrame) -> None:
    """Replace the files of ``rows`` whose lines are new or differ, in the rows and in the tables beside them."""
    old = last_digests(spark, root).select("file_id", F.col("load").alias("replaces"), F.struct(*DIGEST).alias("old"))
    changed = file_digests(rows).join(old, "file_id", "left").where(~F.struct(*DIGEST).eqNullSafe(F.col("old"))).drop("old")
    _add_load(spark, root, changed, {"rows": rows, **beside})


def remove_files(spark: SparkSession, root: str, ids: DataFrame) -> None:
    """Take the files of ``ids`` out of the archive; files that are not in it do not matter."""
    present = last_digests(spark, root).where("lines > 0").join(ids.select("file_id").distinct(), "file_id", "left_semi")
    none = [F.lit(0).cast(kind).alias(name) for name, kind in zip(DIGEST, ("bigint", "decimal(30,0)", "decimal(30,0)"))]
    _add_load(spark, root, present.select("file_id", *none, F.col("load").alias("replaces")), {})


def merge_into_table(spark: SparkSession, root: str, source: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """Merge ``source`` into the archive at ``root`` and return the archive's rows.

    When no archive exists yet, it is created from ``initial`` first. Any
    failure to read an existing one is raised.
    """
    root = root.rstrip("/")
    if initial is not None:
        create_archive(spark, root, initial)
    elif read_if_written(spark, f"{root}/loads") is None:
        raise ValueError(f"no archive at {root} and no initial rows given")
    merge_files(spark, root, source.select(*read_archive(spark, root).columns))
    return read_archive(spark, root)
