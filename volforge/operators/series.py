"""Volatility time series, their rolling mean and the daily shock.

Semantics that matter:

* The rolling window counts rows of a date axis shared by all series of a
  key (a curve, or a request): the axis is every date any of the key's series
  has, and each series gets a row on every axis date (null vol where it has no
  quote). Windows never count calendar days.
* ``rolling_mean`` averages the non-null vol of the current and previous
  ``window - 1`` axis rows, and is null when fewer than
  ``min(window, axis dates, 10)`` of them are non-null.
* ``daily_change`` is the rolling mean minus the previous axis row's.

Quotes are first reduced to one row per key, date and series (partial
aggregation absorbs hot curves); every later step works on that small table,
and window partitions hold one row per axis date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volforge.functions import columns as C
from volforge.functions.ladder import MAX_WINDOW, SINGLE_SERIES

SERIES_COLUMNS = ("basis", "date", "series", "vol", "rolling_mean", "daily_change")


def contract_cells(rows: DataFrame, keys: Sequence[str] = ("basis",)) -> DataFrame:
    """Mean numeric mid per key, date and trimmed contract month; rows without one drop."""
    keys = list(keys)
    return (
        rows.select(*keys, "date", C.utrim_or_null("contract_month").alias("series"), "mid")
        .where(F.col("series").isNotNull())
        .groupBy(*keys, "date", "series")
        .agg(F.avg("mid").alias("vol"))
    )


def ewma_sums(rows: DataFrame, keys: Sequence[str] = ("basis",), *also: Column) -> DataFrame:
    """Sum ``s`` and count ``n`` of mid per key, date, contract month and whether the file has one.

    Means over any of these groups follow from the sums, without the raw rows. ``also`` are further aggregates.
    """
    has_cm = F.coalesce(F.col("has_contract_month"), F.lit(False))
    return rows.groupBy(*keys, "date", C.utrim_or_null("contract_month").alias("cm"), has_cm.alias("has_cm")).agg(
        F.sum("mid").alias("s"), F.count("mid").alias("n"), *also
    )


def ewma_cells(rows: DataFrame, keys: Sequence[str] = ("basis",)) -> DataFrame:
    """EWMA series cells of raw rows; see ``cells_of_sums``."""
    return cells_of_sums(ewma_sums(rows, keys), keys)


def cells_of_sums(sums: DataFrame, keys: Sequence[str] = ("basis",)) -> DataFrame:
    """EWMA series cells: split by contract month when any of the key's files has one.

    If any row of a key comes from a file whose header has Contract_Month, the
    series is the trimmed contract month and rows without one drop; otherwise
    all rows of the key form the single series 'EWMA_Volatility'.
    """
    any_cm = F.max("has_cm").over(Window.partitionBy(*keys))
    labelled = sums.select(
        *keys,
        "date",
        F.when(any_cm, F.col("cm")).otherwise(F.lit(SINGLE_SERIES)).alias("series"),
        "s",
        "n",
    ).where(F.col("series").isNotNull())
    return labelled.groupBy(*keys, "date", "series").agg(
        (F.sum("s") / F.sum("n")).alias("vol")
    )


def densify(cells: DataFrame, keys: Sequence[str] = ("basis",)) -> DataFrame:
    """Give every series of a key a row on every axis date of that key.

    Adds ``axis_dates``, the number of distinct dates of the key; cells with a
    null key are not a series of anything and drop out. The cell table (one
    row per key, date and series: bounded by the calendar, not by the number
    of quotes) is hash-partitioned by key once, and everything after runs in
    that partitioning in a single pass: a whole-key window gives each cell
    the key's list of series; one row per key and day then holds that list and
    the day's series -> vol map; exploding the list and looking each series up
    in the map gives the dense grid, with null vol where a series has no
    quote that day. The rolling windows downstream are partitioned by key and
    series, which this partitioning already serves, so the upstream plan runs
    once and no further shuffle follows.
    """
    keys = list(keys)
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    whole_key = Window.partitionBy(*keys)
    per_day = (
        cells.where(present)
        .repartition(*keys)
        .withColumn("_series", F.collect_set("series").over(whole_key))
        .groupBy(*keys, "date")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("series", "vol"))).alias("_vals"),
            F.first("_series").alias("_series"),
        )
    )
    days = per_day.select("*", F.count("*").over(whole_key).alias("axis_dates"))
    grid = days.select(*keys, "date", "axis_dates", "_vals", F.explode("_series").alias("series"))
    return grid.select(
        *keys, "date", "axis_dates", "series", F.try_element_at("_vals", F.col("series")).alias("vol")
    )


def min_periods(window: Column | int, axis_dates: Column | str) -> Column:
    """``min(window, axis dates, 10)``."""
    w = window if isinstance(window, Column) else F.lit(int(window))
    return F.least(w, F.col(axis_dates) if isinstance(axis_dates, str) else axis_dates, F.lit(10))


def add_rolling(grid: DataFrame, keys: Sequence[str] = ("basis",), window: int | str = 21) -> DataFrame:
    """Add ``rolling_mean`` and ``daily_change`` over the densified grid.

    ``window`` is a row count, or the name of a column holding a per-key window
    when keys carry different windows. A window in a column must lie between
    1 and ``MAX_WINDOW`` rows, else the job fails with a message.
    """
    keys = list(keys)
    order = Window.partitionBy(*keys, "series").orderBy("date")
    if isinstance(window, str):
        rows = F.col(window)
        message = F.concat(F.lit(f"rolling window outside 1 to {MAX_WINDOW} rows: "), rows.cast("string"))
        rows = F.when(rows.between(1, MAX_WINDOW), rows).otherwise(F.raise_error(message).cast("int"))
        frame = order.rowsBetween(1 - MAX_WINDOW, 0)
        rn = F.row_number().over(order)
        recent = F.collect_list(F.struct(rn.alias("rn"), F.col("vol").alias("v"))).over(frame)
        df = grid.select("*", rn.alias("_rn"), rows.alias("_rows"), recent.alias("_recent"))
        inside = F.filter(
            "_recent", lambda x: (x["rn"] > F.col("_rn") - F.col("_rows")) & x["v"].isNotNull()
        )
        df = df.select(
            "*",
            F.size(inside).alias("_cnt"),
            F.aggregate(inside, F.lit(0.0), lambda acc, x: acc + x["v"]).alias("_sum"),
        )
        mean = F.when(
            F.col("_cnt") >= min_periods(F.col("_rows"), "axis_dates"), F.col("_sum") / F.col("_cnt")
        )
        df = df.withColumn("rolling_mean", mean).drop("_rn", "_rows", "_recent", "_cnt", "_sum")
    else:
        frame = order.rowsBetween(1 - int(window), 0)
        cnt = F.count("vol").over(frame)
        mean = F.when(cnt >= min_periods(int(window), "axis_dates"), F.avg("vol").over(frame))
        df = grid.withColumn("rolling_mean", mean)
    return df.withColumn(
        "daily_change", F.col("rolling_mean") - F.lag("rolling_mean").over(order)
    )


def rolling_sweep(grid: DataFrame, windows: Sequence[int], keys: Sequence[str] = ("basis",)) -> DataFrame:
    """Rolling mean and daily change for several windows in one pass over one grid.

    All windows share the partitioning and order (key, series, date), so Spark
    evaluates them in a single window operator; each grid row then unfolds
    into one row per window, labelled ``window``.
    """
    keys = list(keys)
    order = Window.partitionBy(*keys, "series").orderBy("date")
    df = grid
    for w in windows:
        frame = order.rowsBetween(1 - int(w), 0)
        mean = F.when(F.count("vol").over(frame) >= min_periods(int(w), "axis_dates"), F.avg("vol").over(frame))
        df = df.withColumn(f"_rm{w}", mean)
    for w in windows:
        df = df.withColumn(f"_dc{w}", F.col(f"_rm{w}") - F.lag(f"_rm{w}").over(order))
    per_window = F.array(
        *[
            F.struct(
                F.col(f"_rm{w}").alias("rolling_mean"),
                F.col(f"_dc{w}").alias("daily_change"),
                F.lit(int(w)).alias("window"),
            )
            for w in windows
        ]
    )
    return df.select(*keys, "date", "series", "vol", F.inline(per_window))


def series_report(cells: DataFrame, keys: Sequence[str] = ("basis",), window: int | str = 21) -> DataFrame:
    """Densify the cells and add rolling mean and daily change."""
    keys = list(keys)
    out = add_rolling(densify(cells, keys), keys, window)
    extra = [window] if isinstance(window, str) and window not in keys else []
    return out.select(*keys, "date", "series", "vol", "rolling_mean", "daily_change", *extra)


def series_range(report: DataFrame, keys: Sequence[str] = ("basis",)) -> DataFrame:
    """Per key and series: axis dates, range of non-null vol and of non-null rolling mean."""
    keys = list(keys)
    return report.groupBy(*keys, "series").agg(
        F.count("*").alias("dates"),
        F.min("vol").alias("vol_min"),
        F.max("vol").alias("vol_max"),
        F.min("rolling_mean").alias("rolling_min"),
        F.max("rolling_mean").alias("rolling_max"),
    )


def first_n_series(report: DataFrame, n: int = 3, keys: Sequence[str] = ("basis",)) -> DataFrame:
    """Keep all rows of the first ``n`` series of each key, series ranked as text."""
    keys = list(keys)
    ranks = (
        report.select(*keys, "series")
        .distinct()
        .withColumn("_r", F.dense_rank().over(Window.partitionBy(*keys).orderBy("series")))
        .where(F.col("_r") <= n)
        .drop("_r")
    )
    return report.join(ranks, keys + ["series"], "left_semi").select(*report.columns)


def largest_shocks(report: DataFrame, k: int = 10, keys: Sequence[str] = ("basis",)) -> DataFrame:
    """Top ``k`` rows per key by absolute daily change; ties by date, then series.

    Two steps: the top ``k`` of each (key, series) first, then the top ``k`` of
    those per key, so the final ranking window holds at most ``k`` rows per
    series of a key, however long the series are.
    """
    keys = list(keys)
    ranking = [F.abs("daily_change").desc(), "date", "series"]
    shocks = report.where(F.col("daily_change").isNotNull())
    per_series = (
        shocks.withColumn("_r", F.row_number().over(Window.partitionBy(*keys, "series").orderBy(*ranking)))
        .where(F.col("_r") <= k)
        .drop("_r")
    )
    return (
        per_series.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*ranking)))
        .where(F.col("rank") <= k)
        .select(*keys, "rank", "date", "series", "daily_change", "rolling_mean")
    )


def change_correlation(levels: DataFrame, curves: DataFrame) -> DataFrame:
    """Pearson correlation of the changes of every two curves between the dates both have.

    ``levels`` holds one ``level`` per ``curve`` and ``date``, ``curves`` the catalog (``curve``). The work is bounded
    by the catalog's pairs and the calendar. Pairs without shared dates have 0 ``days``; ``correlation`` is null
    with fewer than two changes, or if a curve's changes are all equal.
    """
    pair = ["basis_a", "basis_b"]
    first, second = (levels.select(F.col("curve").alias(name), "date", F.col("level").alias(f"{name}_level")) for name in pair)
    order = Window.partitionBy(*pair).orderBy("date")
    changes = first.join(second, "date").where("basis_a < basis_b").select(
        *pair, *[(F.col(f"{name}_level") - F.lag(f"{name}_level").over(order)).alias(f"{name}_change") for name in pair]
    )
    x, y = F.col("basis_a_change"), F.col("basis_b_change")
    moved = changes.groupBy(*pair).agg(
        F.count("*").alias("days"),
        F.when(F.count(x) >= 2, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))).alias("correlation"),
    )
    names = [curves.select(F.col("curve").alias(name)) for name in pair]
    pairs = names[0].join(names[1], F.col("basis_a") < F.col("basis_b"))
    return pairs.join(moved, pair, "left").select(*pair, F.coalesce("days", F.lit(0).cast("long")).alias("days"), "correlation")


def report_sheets(report: DataFrame, window: int = 21, keys: Sequence[str] = ("basis",)) -> DataFrame:
    """The three report sheets as one long table: Original_TS, Rolling_{w}D, Daily_Change."""
    keys = list(keys)
    sheets = F.array(
        F.struct(F.lit("Original_TS").alias("sheet"), F.col("vol").alias("value")),
        F.struct(F.lit(f"Rolling_{int(window)}D").alias("sheet"), F.col("rolling_mean").alias("value")),
        F.struct(F.lit("Daily_Change").alias("sheet"), F.col("daily_change").alias("value")),
    )
    return report.select(*keys, "date", "series", F.inline(sheets)).select(
        *keys, "sheet", "date", "series", "value"
    )
