"""Landing drops: new raw quote files (plain CSV or ZIP archives) as a binary table.

``landing_files`` carries whole file bytes per row, as Spark's ``binaryFile``
source lists a folder. Decoding runs in ``mapInArrow`` tasks (see
``landing_decode``); file status, filters, alignment and everything after are
Spark expressions. The decoder module is registered to be pickled by value,
so executors need only PySpark, pandas and the standard library.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volforge.functions import columns as C
from volforge.session import stored_once
from volforge.sources import landing_decode as D

cloudpickle.register_pickle_by_value(D)

INGEST_COLUMNS = (
    "file_id",
    "member",
    "basis",
    "type",
    "call_put",
    "mid",
    "curve_date",
    "date",
    "contract_month",
    "comment",
)
MIN_BYTES = 10
#: A line whose quotes enclose whole fields.
REGULAR_LINE = r'^(?:[^",]*+|"(?:[^"]++|"")*+")(?:,(?:[^",]*+|"(?:[^"]++|"")*+"))*+$'
#: Bytes of a folder's files that one task is to read, about.
TASK_BYTES = 128 << 20


def read_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing table."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/landing_files.parquet")


def folder_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` below ``folder`` and ``length`` of every file in it, at any depth.

    Tasks list the folders, one level of the tree after the other; the driver only learns whether there is a next one.
    """
    level, found = spark.createDataFrame([("",)], "path string"), []
    while not found or not level.isEmpty():
        listed = level.repartition("path").mapInPandas(lambda batches: D.children_of(batches, folder), "path string, length long, folder boolean")
        found.append(stored_once(listed, "listing"))
        level = found[-1].where("folder").select("path")
    return reduce(DataFrame.unionByName, found).where("NOT folder").select("path", "length")


def folder_contents(files: DataFrame, folder: str) -> DataFrame:
    """Listed files of a folder with their bytes, as the landing table has them.

    ``path`` is the path below ``folder`` and also serves as ``file_id``. Tasks read the files, about ``TASK_BYTES`` each.
    The content of a file that cannot be read is null.
    """
    size = files.agg(F.sum("length")).first()[0] or 0
    tasks = max(files.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES)
    return files.repartition(tasks, "path").mapInPandas(
        lambda batches: D.contents_of(batches, folder), "file_id string, path string, length long, content binary"
    )


def folder_rows(spark: SparkSession, folder: str, files: DataFrame, year: int | None = None) -> DataFrame:
    """The quote rows of all usable files and ZIP members of a listed folder, with the path as ``file_id``.

    Spark's own readers find the lines of plain CSV files and split them; of each file only the first bytes pass through
    Python, to learn its header. ZIP archives, names that those readers skip, and files with other encodings, damaged text
    or irregular quotes are decoded as landing files are. With a ``year``, only files and members with its
    '{year}MMDD' in their name count, and other files are not opened.
    """
    digits = "" if year is None else f"{int(year):04d}" + 4 * "[0-9]"
    name = C.base_name("path")
    archived = F.lower(name).endswith(".zip")
    plain = C.is_csv_name(name, any_case=True) & ~F.col("path").rlike(r"(^|/)[_.]")
    files = files.where(archived | name.rlike(digits))
    head = files.where(plain & (F.col("length") >= MIN_BYTES)).repartition("path").mapInPandas(lambda batches: D.heads_of(batches, folder), "path string, first string, header array<string>")
    heads = stored_once(head, "headers")
    widest = heads.agg(F.max(F.size("header"))).first()[0] or 1

    glob = f"*{digits}{'*' if digits else ''}.[cC][sS][vV]"
    text = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", glob).schema("value string").text(folder)
    # The reader gives escaped paths, in which a plus sign stands for itself.
    whole_path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    root = re.sub("^[a-z0-9]+:/*", "/", folder).rstrip("/")
    lines = text.select("value", F.substring_index(whole_path, f"{root}/", -1).alias("path")).where(C.utrim("value") != "")
    known = lines.join(heads.where("first IS NOT NULL"), "path")

    quoted = F.col("value").contains('"')
    odd = F.col("value").contains("\ufffd") | F.col("value").contains("\x00") | (quoted & ~F.col("value").rlike(REGULAR_LINE))
    fields = F.length(F.regexp_replace("value", '"[^"]*+"', "")) - F.length(F.regexp_replace("value", '"[^"]*+"|,', "")) + 1
    split = F.from_csv("value", ", ".join(f"c{i} string" for i in range(widest)), {"escape": '"'})
    parsed = known.select("path", "header", (F.col("value") == F.col("first")).alias("heading"), odd.alias("odd"), fields.alias("fields"), C.computed_once(cells=split))
    cells = F.array(*[f"cells.c{i}" for i in range(widest)])
    cell = lambda title: F.nullif(F.try_element_at("cells", F.nullif(F.array_position("header", F.lit(title)).cast("int"), F.lit(0))), F.lit(""))
    parsed = stored_once(
        parsed.select("path", "header", "heading", "odd", "fields", cells.alias("cells")).select("path", "heading", "odd", "fields", F.size("header").alias("width"), _has_required("header").alias("required"), *[cell(title).alias(column) for title, column in D.TARGETS]),
        "parsed-lines",
    )
    # The first line of each file is its header; further lines like it are data. They are told apart here, where the files need not be read again.
    columns = [c for c in parsed.columns if c != "heading"]
    again = parsed.where("heading").groupBy(*columns).agg(F.count("*").alias("_n")).where("_n > 1")
    parsed = parsed.where("NOT heading").select(*columns).unionByName(again.withColumn("_n", F.explode(F.sequence(F.lit(2), "_n"))).select(*columns))

    irregular = parsed.where("odd").select("path").unionByName(heads.where("first IS NULL").select("path")).distinct()
    native = parsed.where("required AND fields <= width").join(irregular, "path", "left_anti")
    native = native.select(F.col("path").alias("file_id"), F.lit(None).cast("string").alias("member"), *INGEST_COLUMNS[2:])
    rest = files.join(irregular.withColumn("irregular", F.lit(True)), "path", "left").where(F.col("irregular") | ~plain)
    decoded = landing_rows(folder_contents(rest.select("path", "length"), folder)).where(F.col("name").rlike(digits))
    return native.unionByName(ingest_rows(decoded))


def _has_required(header: str) -> Column:
    return F.size(F.array_except(F.array(*map(F.lit, D.REQUIRED)), header)) == 0


def _decoded(landing: DataFrame, rows_of_file, schema: str) -> DataFrame:
    """Decode the files; ``file_id`` keeps the type it has in ``landing``."""
    schema = schema.replace("file_id long", f"file_id {landing.schema['file_id'].dataType.simpleString()}")
    return landing.select("file_id", "path", "content").mapInArrow(lambda batches: D.decoded(batches, rows_of_file, schema), schema)


def landing_sources(landing: DataFrame) -> DataFrame:
    """One row per plain file and per ZIP file entry, with encoding, raw header and data-line count."""
    return _decoded(landing, D.sources_of, D.SOURCE_SCHEMA)


def landing_lines(landing: DataFrame) -> DataFrame:
    """One row per non-blank line of every decodable CSV source (header included)."""
    return _decoded(landing, D.lines_of, D.LINE_SCHEMA)


def landing_rows(landing: DataFrame) -> DataFrame:
    """One row per data line of every decodable CSV source, cells aligned by header name."""
    return _decoded(landing, D.rows_of, D.ROW_SCHEMA)


def _missing(header: Column) -> Column:
    """Required names (Basis, Type, Curve_Date, in that order) absent from the cleaned header."""
    clean = C.clean_header(F.coalesce(header, F.array().cast("array<string>")))
    return F.filter(
        F.array(*[F.lit(n) for n in D.REQUIRED]), lambda n: ~F.array_contains(clean, n)
    )


def file_status(sources: DataFrame) -> DataFrame:
    """Status of each source, the first that applies, and the missing required columns."""
    missing = _missing(F.col("header"))
    status = (
        F.when(~F.col("is_csv"), "not_csv")
        .when(F.col("nbytes") < MIN_BYTES, "too_small")
        .when(F.col("encoding") == "undecodable", "undecodable")
        .when(F.coalesce(F.col("data_lines"), F.lit(0)) == 0, "no_rows")
        .when(F.size(missing) > 0, "missing_columns")
        .otherwise("ok")
    )
    return sources.select(
        "file_id",
        "member",
        status.alias("status"),
        F.when(status == "missing_columns", missing)
        .otherwise(F.array().cast("array<string>"))
        .alias("missing"),
    )


def usable_rows(rows: DataFrame) -> DataFrame:
    """Rows of usable sources: at least 10 bytes, decodable, required columns, not too long.

    Rows only exist for data lines, so sources without data lines give none.
    """
    return rows.where(
        (F.col("nbytes") >= MIN_BYTES)
        & F.col("has_required")
        & (F.col("fields") <= F.col("header_len"))
    )


def ingest_rows(rows: DataFrame) -> DataFrame:
    """The quote columns of the usable rows."""
    return usable_rows(rows).select(*INGEST_COLUMNS)


def list_csv_files(landing: DataFrame) -> DataFrame:
    """Landing files named '*.csv' in any case and not hidden; ZIP members are not listed."""
    name = C.base_name("path")
    return landing.where(C.is_csv_name(name, any_case=True) & ~name.startswith(".")).select(
        "file_id", "path", "length", name.endswith(".csv").alias("lower_suffix")
    )


def encodings(sources: DataFrame) -> DataFrame:
    """Encoding class and data-line count of each plain CSV landing file."""
    name = F.col("name")
    plain_csv = C.is_csv_name(name, any_case=True) & ~name.startswith(".")
    return sources.where(F.col("member").isNull() & plain_csv).select(
        "file_id", "encoding", F.col("data_lines").alias("rows")
    )
