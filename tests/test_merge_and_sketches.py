"""Upsert laws of the archive merge, and error bounds of the approximate statistics."""

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from volforge.operators.merge import file_digests, merge_by_file, merge_into_table, read_archive
from volforge.plans import landing as P
from volforge.sources.archive import read_quotes


def test_merge_replaces_whole_files_and_is_idempotent(spark, scratch):
    tables = data_dir("sf0.001")
    target = read_quotes(spark, tables).select(
        "file_id", F.lit(None).cast("string").alias("member"), "basis", "type", "call_put", "mid",
        "curve_date", "date", "contract_month", "comment",
    )
    some = target.select("file_id").distinct().orderBy("file_id").limit(3)
    # Made-up replacement rows for three archived files plus one new file.
    source = (
        target.join(some, "file_id", "left_semi").withColumn("mid", F.lit("0.1"))
        .unionByName(target.limit(5).withColumn("file_id", F.lit(-7).cast("long")))
    )
    root = f"{scratch}/archive"
    once = merge_into_table(spark, root, source, initial=target)
    rows_once = sorted(map(tuple, once.collect()), key=str)
    twice = merge_into_table(spark, root, source)
    assert sorted(map(tuple, twice.collect()), key=str) == rows_once
    lazy = sorted(map(tuple, merge_by_file(target, source).collect()), key=str)
    assert lazy == rows_once
    replaced = twice.join(some, "file_id", "left_semi")
    assert replaced.where(F.col("mid") != "0.1").count() == 0
    assert twice.count() == target.join(some, "file_id", "left_anti").count() + source.count()


def test_an_interrupted_merge_leaves_the_archive_as_it_was(spark, scratch):
    # Made-up rows of three files.
    rows = lambda *cells: spark.createDataFrame(cells, "file_id long, mid string")
    content = lambda: sorted(map(tuple, read_archive(spark, scratch).collect()))
    merge_into_table(spark, scratch, rows((2, "b")), initial=rows((1, "a"), (1, "a"), (2, "old")))
    before = [(1, "a"), (1, "a"), (2, "b")]
    assert content() == before
    failing = rows((1, "x")).withColumn("mid", F.raise_error(F.lit("lost")).cast("string"))
    with pytest.raises(Exception, match="lost"):
        merge_into_table(spark, scratch, failing)
    # What a merge leaves that stops before its load is declared finished.
    rows((1, "x")).write.parquet(f"{scratch}/rows/load=load00000003-unfinished")
    files = spark.read.parquet(f"{scratch}/files").where("file_id = 1")
    files.withColumn("replaces", F.col("load")).drop("load").write.parquet(f"{scratch}/files/load=load00000003-unfinished")
    assert content() == before
    loads = spark.read.parquet(f"{scratch}/loads").count()
    merge_into_table(spark, scratch, rows((2, "b")))
    assert content() == before and spark.read.parquet(f"{scratch}/loads").count() == loads
    merge_into_table(spark, scratch, rows((1, "x"), (3, "c")))
    merge_into_table(spark, scratch, rows((1, "a")))
    assert content() == [(1, "a"), (2, "b"), (3, "c")]


def test_merge_landing_row_count_law(spark):
    tables = data_dir("sf0.001")
    merged = P.merge_landing_into_archive(spark, tables)
    src = P.ingest_landing_files(spark, tables)
    target = read_quotes(spark, tables)
    new_ids = src.select("file_id").distinct().join(target.select("file_id").distinct(), "file_id", "left_anti")
    assert merged.count() == target.count() + src.join(new_ids, "file_id", "left_semi").count()


def test_digests_are_exact_sums_of_line_hashes(spark):
    lines = spark.range(3000).selectExpr("id % 3 AS file_id", "CAST(id AS string) AS mid", "IF(id % 7 = 0, NULL, 'x') AS comment").cache()
    hashes = lines.select("file_id", *[F.xxhash64(F.lit(k), "mid", F.isnull("mid"), "comment", F.isnull("comment")).alias(f"h{k}") for k in (1, 2)]).collect()
    expected = {i: (1000, *(sum(r[f"h{k}"] for r in hashes if r["file_id"] == i) for k in (1, 2))) for i in range(3)}
    assert {r["file_id"]: (r["lines"], int(r["low"]), int(r["high"])) for r in file_digests(lines).collect()} == expected
