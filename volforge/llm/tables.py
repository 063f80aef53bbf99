"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volforge.session import work_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str, *folders: str) -> DataFrame:
    """The same rows, written once to the cluster's shared work folder and read from there.

    Later steps then read finished files: nothing upstream runs twice, and a lost executor costs only its own tasks.
    The values of the columns ``folders`` become subfolders.
    """
    path = work_dir(df.sparkSession, name)
    df.write.partitionBy(*folders).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(name: str, df: DataFrame) -> str:
    """The name with as many underscores after it as it takes to differ from all columns, in whatever case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def uniform(*columns: Column) -> Column:
    """A number in [0, 1) fixed by the values: the top 53 bits of their 64-bit hash."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) * F.lit(2.0**-53)
