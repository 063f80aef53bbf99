import datetime as dt

from pyspark.sql import functions as F

from volforge.functions import columns as C


def values(spark, col_fn, inputs, typ="string"):
    df = spark.createDataFrame([(x,) for x in inputs], f"s {typ}")
    return [r[0] for r in df.select(col_fn(F.col("s"))).collect()]


def test_parse_date_accepts_the_four_layouts(spark):
    got = values(
        spark,
        C.parse_date,
        ["2024-01-05", "2024-01-05 10:30:00", "1/5/2024", "12/31/2024", "20240105", " 2024-01-05\t"],
    )
    assert got == [
        dt.datetime(2024, 1, 5),
        dt.datetime(2024, 1, 5, 10, 30),
        dt.datetime(2024, 1, 5),
        dt.datetime(2024, 12, 31),
        dt.datetime(2024, 1, 5),
        dt.datetime(2024, 1, 5),
    ]


def test_parse_date_rejects_junk_and_impossible_days(spark):
    got = values(
        spark, C.parse_date, ["not a date", "TBD", "2024-02-30", "20241301", "1/5/2024 00:00:00", "2024-1-5", None]
    )
    assert got == [None] * 7


def test_parse_mid_keeps_finite_numbers_only(spark):
    got = values(
        spark,
        C.parse_mid,
        ["0.5", " 1.25 ", "-0.3", "0", "1e3", "NaN", "inf", "1.5d", "-", "N/A", "bad", "1e999", "", None],
    )
    assert got == [0.5, 1.25, -0.3, 0.0, 1000.0] + [None] * 9


def test_moneyness_is_an_exact_ladder_lookup(spark):
    got = values(
        spark,
        lambda c: C.strike_to_moneyness(C.norm_key(c)),
        ["ATM", " atm ", "ATM - $1.00", "ATM + $2.00", "ATM + $1.25", "ATM + $3.00", "ATM+$0.25", "ATM + $0.5", "HIST"],
    )
    assert got == [0.0, 0.0, -1.0, 2.0, 1.25, None, None, None, None]


def test_moneyness_label_parser_accepts_any_offset_and_numbers(spark):
    got = values(spark, C.parse_moneyness_label, ["ATM", "ATM - $0.25", "ATM + $3.00", "0.75", "x"])
    assert got == [0.0, -0.25, 3.0, 0.75, None]


def test_unicode_trim_and_header_cleanup(spark):
    # Made-up cell text: tab, space and ideographic space around, a no-break space inside.
    assert values(spark, C.utrim, ["\t CENTRAL\u00a0HUB \u3000"]) == ["CENTRAL\u00a0HUB"]
    # Made-up header cells padded with spaces, a tab and zero-width spaces.
    df = spark.createDataFrame([(["\u200bBasis ", " Type\u200b", "Curve_Date\t"],)], "h array<string>")
    assert df.select(C.clean_header("h")).first()[0] == ["Basis", "Type", "Curve_Date"]
    assert df.select(C.trim_header("h")).first()[0] == ["\u200bBasis", "Type\u200b", "Curve_Date"]


def test_date_ordinal_matches_python(spark):
    got = values(spark, C.date_ordinal, [dt.datetime(2024, 1, 2), dt.datetime(1, 1, 1, 0, 0)], "timestamp_ntz")
    assert got == [dt.date(2024, 1, 2).toordinal(), 1]


def test_file_name_date(spark):
    df = spark.createDataFrame(
        [("vols_20240105.csv",), ("my vols 20241301.csv",), ("vols_20230105.csv",), ("a_20240105_20240210.csv",)],
        "n string",
    )
    hit, day = C.year_date_in_name("n", 2024)
    got = [tuple(r) for r in df.select(hit, day).collect()]
    assert got == [
        ("20240105", dt.datetime(2024, 1, 5)),
        ("20241301", None),
        (None, None),
        ("20240105", dt.datetime(2024, 1, 5)),
    ]


def test_trim_removes_each_kind_of_white_space_and_nothing_else(spark):
    for c in C.WHITESPACE_CHARS:
        assert values(spark, C.utrim, [f"{c}a b{c}", f"a{c}", f"{c}~", c]) == ["a b", "a", "~", ""]
    assert values(spark, C.utrim, ["!", "~x", "é", "\x7f", "\u200b", "", None]) == ["!", "~x", "é", "\x7f", "\u200b", "", None]


def test_a_second_of_sixty_is_the_next_minute(spark):
    found = values(spark, C.parse_date, ["2024-03-05 23:59:60", "2024-03-05 23:59:61", "2024-03-05 24:00:00"])
    assert found == [dt.datetime(2024, 3, 6), None, None]
