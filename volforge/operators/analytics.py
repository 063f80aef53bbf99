"""Analyses on top of the series report: EWMA smoothing, shocks and trends.

Both read the report's own rows, one per curve, series and day, so a window
partition holds at most the calendar, however many quotes stand behind it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Weights below this share of the newest day's are lost in a double anyway.
NEGLIGIBLE = 1e-17


def ewma_smooth(report: DataFrame, span: int = 21) -> DataFrame:
    """Exponentially weighted mean of each series, ``alpha = 2 / (span + 1)``.

    ``ewma[t] = alpha * vol[t] + (1 - alpha) * ewma[t-1]``, starting at the
    first day's vol, over the days the series was quoted. The frame reaches
    back as far as a day's weight still counts in a double.
    """
    if span < 1:
        raise ValueError(f"span must be at least 1, not {span}")
    alpha = 2.0 / (span + 1.0)
    back = 0 if alpha == 1.0 else math.ceil(math.log(NEGLIGIBLE) / math.log(1.0 - alpha))
    recent = Window.partitionBy("basis", "series").orderBy("date").rowsBetween(-back, 0)
    days = report.where(F.col("vol").isNotNull()).select(
        "basis", "series", "date", "vol", F.collect_list("vol").over(recent).alias("recent")
    )
    smoothed = F.aggregate("recent", F.get("recent", F.lit(0)), lambda mean, vol: alpha * vol + (1.0 - alpha) * mean)
    return days.select("basis", "series", "date", "vol", smoothed.alias("ewma"))


def shocks_and_trends(
    report: DataFrame, z_window: int = 60, z_threshold: float = 3.0, trend_lag: int = 5
) -> DataFrame:
    """Flag shocks and label trends in the report's daily changes.

    * ``zscore``: the daily change against the mean and standard deviation of
      the changes of the previous ``z_window`` rows; null if those do not vary.
      ``is_shock`` when ``|z| >= z_threshold``.
    * ``trend``: 'up', 'down' or 'flat' by the sign of the rolling mean's change
      over the last ``trend_lag`` rows; null until enough history exists.
    """
    order = Window.partitionBy("basis", "series").orderBy("date")
    prior = order.rowsBetween(-z_window, -1)
    change, spread = F.col("daily_change"), F.stddev_samp("daily_change").over(prior)
    slope = F.col("rolling_mean") - F.lag("rolling_mean", trend_lag).over(order)
    scored = report.select(
        "basis", "series", "date", "vol", "rolling_mean", "daily_change",
        F.when(spread > 0, (change - F.avg("daily_change").over(prior)) / spread).alias("zscore"),
        slope.alias("slope"),
    )
    return scored.select(
        "basis", "series", "date", "vol", "rolling_mean", "daily_change", "zscore",
        F.coalesce(F.abs("zscore") >= z_threshold, F.lit(False)).alias("is_shock"),
        F.when(F.col("slope") > 0, "up").when(F.col("slope") < 0, "down").when(F.col("slope") == 0, "flat").alias("trend"),
    )
