"""Implied-volatility surfaces: mean quote by day and moneyness, per month and per year.

A cell is the mean mid of all usable quotes of one curve, day and moneyness,
pooling calls, puts, contract months and repeated lines. Cells are aggregated
once per month (partial aggregation on the map side keeps a hot curve cheap)
and then labelled twice, as the month 'yyyy-MM' and as the year 'yyyy': a
yearly surface holds the same daily cells, never a yearly average.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volforge.functions import columns as C
from volforge.functions.ladder import LADDER_LABELS, WIDE_COLUMNS

SURFACE_COLUMNS = ("basis", "period_kind", "period", "date", "moneyness", "vol", "date_ordinal")


def surface_rows(clean: DataFrame) -> DataFrame:
    """Cleaned quotes that can sit on a surface: date, moneyness and mid all present."""
    return clean.where(
        F.col("date").isNotNull() & F.col("moneyness").isNotNull() & F.col("mid").isNotNull()
    )


def monthly_cells(rows: DataFrame, keys: Sequence[str] = ("basis",)) -> DataFrame:
    """One row per key, month, date and moneyness: ``vol`` (mean mid) and ``quotes``."""
    keys = list(keys)
    return (
        rows.groupBy(*keys, C.year_month_text("date").alias("period"), "date", "moneyness")
        .agg(F.avg("mid").alias("vol"), F.count("*").alias("quotes"))
        .select(
            *keys,
            F.lit("month").alias("period_kind"),
            "period",
            "date",
            "moneyness",
            "vol",
            C.date_ordinal("date").alias("date_ordinal"),
            "quotes",
        )
    )


def surface_cells(rows: DataFrame, keys: Sequence[str] = ("basis",)) -> DataFrame:
    """Monthly cells plus the same cells labelled by year (``period_kind`` 'year')."""
    keys = list(keys)
    month = monthly_cells(rows, keys)
    labels = F.array(
        F.struct(F.lit("month").alias("kind"), F.col("period").alias("label")),
        F.struct(F.lit("year").alias("kind"), F.substring("period", 1, 4).alias("label")),
    )
    return month.select(
        *keys,
        F.inline(labels),
        "date",
        "moneyness",
        "vol",
        "date_ordinal",
        "quotes",
    ).withColumnsRenamed({"kind": "period_kind", "label": "period"}).select(
        *keys, "period_kind", "period", "date", "moneyness", "vol", "date_ordinal", "quotes"
    )


def surface_wide(cells: DataFrame, keys: Sequence[str] = ("basis",)) -> DataFrame:
    """One row per key, period and date; one column per ladder level (fixed set).

    Conditional aggregation over the fixed ladder replaces a data-dependent pivot,
    so the schema never depends on the data and no extra pass finds the levels.
    """
    keys = list(keys) + ["period_kind", "period", "date"]
    return cells.groupBy(*keys).agg(
        *[F.max(F.when(F.col("moneyness") == off, F.col("vol"))).alias(name) for name, off in WIDE_COLUMNS]
    )


def wide_with_labels(wide: DataFrame) -> DataFrame:
    """Rename the wide value columns to the ladder labels and add ``date_ordinal``."""
    renamed = wide.withColumnsRenamed(
        {name: label for (name, _), label in zip(WIDE_COLUMNS, LADDER_LABELS)}
    )
    return renamed.withColumn("date_ordinal", C.date_ordinal("date"))


def unpivot_wide(wide: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Long cells from a wide surface: every non-id column is a moneyness label.

    Labels are parsed with ``parse_moneyness_label``; only non-null values give rows.
    """
    ids = list(id_columns)
    values = [c for c in wide.columns if c not in ids]
    long = wide.unpivot(ids, [F.col(f"`{c}`").alias(c) for c in values], "label", "vol")
    return long.where(F.col("vol").isNotNull()).select(
        *ids, C.parse_moneyness_label("label").alias("moneyness"), "vol"
    )


def surface_levels(cells: DataFrame, keys: Sequence[str] = ("basis",)) -> DataFrame:
    """Per key and period: the moneyness levels present (ascending), dates and cells.

    ``levels`` is bounded by the 13-label ladder, so collecting it is safe.
    """
    keys = list(keys) + ["period_kind", "period"]
    return cells.groupBy(*keys).agg(
        F.sort_array(F.collect_set("moneyness")).alias("levels"),
        F.count_distinct("date").alias("dates"),
        F.count("*").alias("cells"),
    )


def surface_mesh(cells: DataFrame, keys: Sequence[str] = ("basis",)) -> DataFrame:
    """Dense grid per period: every level present x every date present; holes are null.

    Each date row of a period picks up that period's level list (at most 13
    values) and explodes it; the cells are then left-joined on the full key, so
    no all-pairs join is ever formed.
    """
    pk = list(keys) + ["period_kind", "period"]
    # One exchange of the cells by period, shared by the level lists, the dates and the join.
    cells = cells.repartition(*pk)
    levels = cells.groupBy(*pk).agg(F.collect_set("moneyness").alias("levels"))
    dates = cells.select(*pk, "date").distinct()
    grid = dates.join(levels, pk).select(*pk, "date", F.explode("levels").alias("moneyness"))
    vals = cells.select(*pk, "date", "moneyness", "vol")
    return grid.join(vals, pk + ["date", "moneyness"], "left").select(
        *pk, "moneyness", C.date_ordinal("date").alias("date_ordinal"), "vol"
    )


def surface_coverage(rows: DataFrame, keys: Sequence[str] = ("basis",)) -> DataFrame:
    """Per key and month: distinct dates, distinct levels, cells and quotes behind them."""
    cells = monthly_cells(rows, keys)
    return cells.groupBy(*keys, "period").agg(
        F.count_distinct("date").alias("dates"),
        F.count_distinct("moneyness").cast("int").alias("levels"),
        F.count("*").alias("cells"),
        F.sum("quotes").alias("quotes"),
    )
