"""Incremental jobs: quote rows and landing drops arriving over time.

All three jobs are Structured Streaming queries run with an ``availableNow``
trigger: each call processes whatever arrived since the last call and stops.
Progress lives in a checkpoint folder under the job's output folder, so a
stopped or failed run resumes where it left off.

Aggregating jobs keep running sums and counts in the state store (keys are
curve x day x level, bounded by the calendar, not by the number of quotes) and
emit, per micro-batch, the rows whose aggregates changed ("update" mode). Each
batch's updates are written under their batch id with a dynamic overwrite, so a
replayed batch rewrites its own folder instead of adding rows. The current
table is then the latest update of each key. No watermark is set: late quotes
for old days must still update their cells, and no cell may be dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volforge.functions import columns as C
from volforge.functions.ladder import EWMA_SIDE, HIST_TYPE
from volforge.operators.clean import clean_quotes, surface_quotes
from volforge.session import read_if_written, work_dir
from volforge.sources import landing as L
from volforge.sources.archive import file_facts, read_files

#: Bytes of Parquet files that one batch takes, about. Each batch visits the whole state store, however little it brings.
BATCH_BYTES = 1 << 30


def read_stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in modification-time order, about ``BATCH_BYTES`` or so many files at a time.

    The table may be one file or a folder of files; a glob path covers both,
    and new files dropped into the folder are picked up by later runs.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    pattern = f"{path[:-1]}[{path[-1]}]"
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option(*limit).parquet(pattern)


def _write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def run_available(stream: DataFrame, out: str, sink: Callable[[DataFrame, int], None], mode: str) -> None:
    """Process everything available now through ``sink`` and stop; progress under ``out/checkpoint``."""
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{out}/checkpoint")
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_per_key(spark: SparkSession, updates: str, keys: dict[str, str], values: dict[str, str]) -> DataFrame:
    """The newest update of each key across all written batches; none if no batch had rows. Columns come with their types."""
    df = read_if_written(spark, updates)
    if df is None:
        return spark.createDataFrame([], ", ".join(f"{name} {kind}" for name, kind in (keys | values).items()))
    latest = F.max_by(F.struct(*values), "batch_id")
    return df.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def _updates_sink(path: str, finish: Callable[[DataFrame], DataFrame]):
    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(finish(batch), batch_id, path)

    return sink


def daily_series_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Daily mean EWMA vol per case-folded curve, kept current as quote rows stream in."""
    out = out or work_dir(spark, "daily_series_stream")
    facts = file_facts(read_files(spark, tables_dir))
    quotes = read_stream(spark, tables_dir, "vol_quotes")
    # Few lines are of this kind, so they are picked before their values are parsed.
    quotes = quotes.where((C.norm_key("type") == HIST_TYPE) & (C.norm_key("call_put") == EWMA_SIDE))
    ewma = clean_quotes(quotes, facts).where(F.col("mid").isNotNull() & F.col("date").isNotNull())
    agg = ewma.groupBy(F.upper("basis").alias("basis"), "date").agg(
        F.sum("mid").alias("s"), F.count("*").alias("quotes")
    )
    def finish(b: DataFrame) -> DataFrame:
        return b.select("basis", "date", (F.col("s") / F.col("quotes")).alias("vol"), "quotes")

    run_available(agg, out, _updates_sink(f"{out}/updates", finish), "update")
    return latest_per_key(spark, f"{out}/updates", {"basis": "string", "date": "timestamp_ntz"}, {"vol": "double", "quotes": "long"})


def surface_cells_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Monthly surface cells of every curve, kept current as quote rows stream in."""
    out = out or work_dir(spark, "surface_cells_stream")
    facts = file_facts(read_files(spark, tables_dir))
    rows = surface_quotes(read_stream(spark, tables_dir, "vol_quotes"), facts)
    agg = rows.groupBy("basis", C.year_month_text("date").alias("period"), "date", "moneyness").agg(
        F.sum("mid").alias("s"), F.count("*").alias("quotes")
    )
    def finish(b: DataFrame) -> DataFrame:
        mean = (F.col("s") / F.col("quotes")).alias("vol")
        return b.select("basis", "period", "date", "moneyness", mean, "quotes")

    run_available(agg, out, _updates_sink(f"{out}/updates", finish), "update")
    return latest_per_key(spark, f"{out}/updates", {"basis": "string", "period": "string", "date": "timestamp_ntz", "moneyness": "double"}, {"vol": "double", "quotes": "long"})


def ingest_landing_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Ingest landing drops as they arrive; a restart resumes without losing or doubling a file.

    Each batch's rows go to ``out/rows`` and its skipped sources (with reason)
    to ``out/skipped``, both under the batch id. A file id delivered in more
    than one batch keeps only the rows of its first batch.
    """
    out = out or work_dir(spark, "ingest_landing_stream")
    # A batch per table file tells apart deliveries of the same file id.
    landing = read_stream(spark, tables_dir, "landing_files", files_per_batch=1)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _write_batch(L.ingest_rows(L.landing_rows(batch)), batch_id, f"{out}/rows")
        status = L.file_status(L.landing_sources(batch))
        _write_batch(status.where(F.col("status") != "ok"), batch_id, f"{out}/skipped")
        batch.unpersist()

    run_available(landing, out, sink, "append")
    columns = L.ingest_rows(L.landing_rows(L.read_landing(spark, tables_dir))).withColumn("batch_id", F.lit(0)).schema
    rows = spark.read.schema(columns).parquet(f"{out}/rows")  # batches may hold no usable file
    first = rows.groupBy("file_id").agg(F.min("batch_id").alias("batch_id"))
    return rows.join(first, ["file_id", "batch_id"], "left_semi").select(*L.INGEST_COLUMNS)
