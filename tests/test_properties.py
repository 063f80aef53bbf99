"""Properties of the surfaces: order, duplication and other curves never change a cell."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from volforge.functions.ladder import LADDER_LABELS
from volforge.operators import surface as V

quote = st.tuples(
    st.sampled_from(["A", "B", "a"]),
    st.integers(min_value=0, max_value=70),
    st.sampled_from(LADDER_LABELS),
    st.integers(min_value=1, max_value=400),
)


def rows_df(spark, rows):
    data = [(b, dt.datetime(2024, 1, 1) + dt.timedelta(days=d), m, q / 128.0) for b, d, m, q in rows]
    df = spark.createDataFrame(data, "basis string, date timestamp_ntz, label string, mid double")
    from volforge.functions import columns as C

    return df.select("basis", "date", C.strike_to_moneyness("label").alias("moneyness"), "mid")


def cells(df):
    return sorted(tuple(r) for r in V.surface_cells(df).select(*V.SURFACE_COLUMNS).collect())


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(quote, min_size=1, max_size=40))
def test_surface_laws(spark, rows):
    base = cells(rows_df(spark, rows))
    assert cells(rows_df(spark, list(reversed(rows)) + rows)) == base
    yearly = [(c[0],) + c[3:] for c in base if c[1] == "year"]
    monthly = [(c[0],) + c[3:] for c in base if c[1] == "month"]
    assert sorted(yearly) == sorted(monthly)
    without_b = cells(rows_df(spark, [r for r in rows if r[0] != "B"]))
    assert without_b == [c for c in base if c[0] != "B"]


series_quote = st.tuples(
    st.sampled_from(["A", "B"]),
    st.integers(min_value=0, max_value=40),
    st.sampled_from(["2024-03", "2024-04", "Mar-24"]),
    st.integers(min_value=1, max_value=400),
)


def series_rows(spark, rows):
    from volforge.operators import series as S

    data = [(b, dt.datetime(2024, 1, 1) + dt.timedelta(days=d), cm, q / 128.0) for b, d, cm, q in rows]
    df = spark.createDataFrame(data, "basis string, date timestamp_ntz, contract_month string, mid double")
    report = S.series_report(S.contract_cells(df), window=5)
    return sorted(
        (r.basis, r.date, r.series, r.vol, r.rolling_mean, r.daily_change) for r in report.collect()
    )


def close_rows(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if abs(u - v) > 1e-9:
                    return False
            elif u != v:
                return False
    return True


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(series_quote, min_size=1, max_size=30))
def test_series_laws(spark, rows):
    base = series_rows(spark, rows)
    assert close_rows(series_rows(spark, list(reversed(rows)) + rows), base)
    only_a = series_rows(spark, [r for r in rows if r[0] == "A"])
    assert close_rows(only_a, [r for r in base if r[0] == "A"])
