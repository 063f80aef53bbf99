"""Hand-worked rolling-window cases: the window counts rows of the shared date axis."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from volforge.operators import series as S
from volforge.operators.analytics import ewma_smooth, shocks_and_trends

D0 = dt.datetime(2024, 1, 1)


def cells(spark, series_values):
    rows = []
    for name, vals in series_values.items():
        for i, v in enumerate(vals):
            if v is not None:
                rows.append(("C", D0 + dt.timedelta(days=i), name, float(v)))
    return spark.createDataFrame(rows, "basis string, date timestamp_ntz, series string, vol double")


def report(spark, series_values, window):
    out = S.series_report(cells(spark, series_values), window=window).orderBy("series", "date").collect()
    by = {}
    for r in out:
        by.setdefault(r.series, []).append((r.rolling_mean, r.daily_change))
    return by


def approx(xs):
    return [None if x is None else pytest.approx(x) for x in xs]


def test_basic_window_of_five(spark):
    got = report(spark, {"A": [1, 2, 3, 4, 5, 6, 14]}, 5)["A"]
    assert [r for r, _ in got] == approx([None, None, None, None, 3, 4, 6.4])
    assert [c for _, c in got] == approx([None, None, None, None, None, 1, 2.4])


def test_short_series_uses_the_number_of_axis_dates(spark):
    got = report(spark, {"A": [1, 2, 6]}, 21)["A"]
    assert [r for r, _ in got] == approx([None, None, 3])
    assert [c for _, c in got] == [None, None, None]


def test_late_hole_in_one_contract(spark):
    a = list(range(1, 13))
    b = list(range(1, 11)) + [None, 22]
    got = report(spark, {"A": a, "B": b}, 21)
    assert [r for r, _ in got["A"]] == approx([None] * 9 + [5.5, 6, 6.5])
    assert [c for _, c in got["A"]] == approx([None] * 10 + [0.5, 0.5])
    assert [r for r, _ in got["B"]] == approx([None] * 9 + [5.5, 5.5, 7])
    assert [c for _, c in got["B"]] == approx([None] * 10 + [0, 1.5])


def test_early_hole_in_one_contract(spark):
    got = report(spark, {"A": list(range(1, 9)), "B": [1, 2, None, 4, 5, 6, 7, 8]}, 5)
    assert [r for r, _ in got["A"]] == approx([None] * 4 + [3, 4, 5, 6])
    assert [c for _, c in got["A"]] == approx([None] * 5 + [1, 1, 1])
    assert [r for r, _ in got["B"]] == approx([None] * 7 + [6])
    assert [c for _, c in got["B"]] == [None] * 8


def test_per_key_window_column_matches_fixed_windows(spark):
    data = {"A": [1, 2, 3, None, 5, 6, 14, 2, 3, 9, 1, 1], "B": [None, 4, 4, 4, 8, 1, None, None, 2, 2, 2, 7]}
    base = cells(spark, data)
    for w in (5, 7):
        fixed = S.series_report(base, window=w).orderBy("series", "date").collect()
        varying = (
            S.series_report(base.withColumn("window", F.lit(w)), keys=["basis", "window"], window="window")
            .orderBy("series", "date")
            .collect()
        )
        assert [(r.rolling_mean, r.daily_change) for r in fixed] == [
            (pytest.approx(r.rolling_mean) if r.rolling_mean is not None else None,
             pytest.approx(r.daily_change) if r.daily_change is not None else None)
            for r in varying
        ]


def test_ewma_and_a_planted_shock(spark):
    # Made-up series: small steps up and down, and one large step on day 40.
    start = dt.datetime(2024, 1, 1)
    changes = [None] + [1.0 if i == 40 else 0.01 * (-1) ** i for i in range(1, 60)]
    vols = [1.0, None, 2.0, 4.0] + [4.0] * 56
    rows = [("NORTH HUB", "2024-03", start + dt.timedelta(i), v, float(i), c) for i, (v, c) in enumerate(zip(vols, changes))]
    schema = "basis string, series string, date timestamp_ntz, vol double, rolling_mean double, daily_change double"
    report = spark.createDataFrame(rows, schema)
    smoothed = [r.ewma for r in ewma_smooth(report, span=3).orderBy("date").collect()]
    assert smoothed[:3] == [1.0, 1.5, 2.75] and len(smoothed) == 59
    assert [r.ewma for r in ewma_smooth(report, span=1).orderBy("date").collect()] == [v for v in vols if v is not None]
    found = shocks_and_trends(report).orderBy("date").collect()
    assert [r.date for r in found if r.is_shock] == [start + dt.timedelta(40)]
    assert [r.trend for r in found[3:7]] == [None, None, "up", "up"]
