"""Single-value cases of the column functions."""

import datetime as dt

from pyspark.sql import functions as F

from marketlens.functions.dates import days_between, month_label
from marketlens.functions.numeric import round2, safe_divide
from marketlens.functions.text import ascii_fold, marker_label


def test_round2_is_half_even_on_the_scaled_double(spark):
    values = [0.125, 2.675, 4.285, 1.005, 2.665, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round2(F.col("x"))).collect()]
    assert got == [0.12, 2.68, 4.28, 1.0, 2.66, None]


def test_safe_divide_gives_null_on_zero(spark):
    df = spark.createDataFrame([(1, 0), (1, None), (3, 2)], "a long, b long")
    assert [r[0] for r in df.select(safe_divide(F.col("a"), F.col("b"))).collect()] == [None, None, 1.5]


def test_ascii_fold_cases(spark):
    cases = {
        "são paulo": "sao paulo",
        "4º centenário": "4o centenario",
        "d´oeste": "d oeste",
        "straße": "strae",
        "ﬁm": "fim",
        "東京": "",
        "SÃO  Paulo ": "SAO  Paulo ",
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "c string")
    got = {r[0]: r[1] for r in df.select("c", ascii_fold("c")).collect()}
    assert got == cases


def test_ascii_fold_is_idempotent(spark):
    df = spark.createDataFrame([("são ´º ﬁ ç",), ("plain",)], "c string")
    once = df.select(ascii_fold("c").alias("c"))
    twice = once.select(ascii_fold("c").alias("c"))
    assert once.collect() == twice.collect()


def test_days_between_counts_calendar_days(spark):
    rows = [
        (dt.datetime(2017, 1, 1, 23, 59), dt.datetime(2017, 1, 2, 0, 1)),
        (dt.datetime(2017, 1, 5, 10, 0), dt.datetime(2017, 1, 3, 9, 0)),
        (dt.datetime(2017, 1, 5, 10, 0), None),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(days_between("a", "b")).collect()] == [1, -2, None]


def test_month_label(spark):
    rows = [(dt.datetime(2018, 2, 1),), (dt.datetime(2017, 12, 31, 23, 59),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    assert [r[0] for r in df.select(month_label("t")).collect()] == ["Feb-2018", "Dec-2017", "N/A-"]


def test_month_label_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 1, 31, 23, 30),)], "t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        assert df.select(month_label("t")).first()[0] == "Jan-2018"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_marker_label(spark):
    df = spark.createDataFrame([("osasco",), (None,)], "c string")
    assert [r[0] for r in df.select(marker_label("c")).collect()] == ["City : osasco", None]


def test_parse_time_and_its_failure(spark):
    import pytest

    from marketlens.functions.dates import parse_time

    df = spark.createDataFrame([("2018-01-02 03:04:05",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_time("s")).collect()]
    assert got == [dt.datetime(2018, 1, 2, 3, 4, 5), None]
    assert df.select(parse_time("s", to="date")).first()[0] == dt.date(2018, 1, 2)
    bad = spark.createDataFrame([("2018-13-45 99:00:00",)], "s string")
    with pytest.raises(Exception, match="does not parse"):
        bad.select(parse_time("s")).collect()
