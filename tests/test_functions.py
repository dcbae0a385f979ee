"""Column functions: strict integers, fields, run-name labels, times and MiB."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skewkit import functions as K


def _one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_strict_integers(spark):
    # Made-up field texts, malformed on purpose.
    cases = {"+0042": 42, "0042": 42, "-7": -7, " 7": None, "7 ": None, "1.0": None, "": None,
             "99999999999999999999": None, "x": None}
    for text, expected in cases.items():
        assert _one(spark, K.strict_long(F.col("s")), text) == expected, text


def test_integer_field_reads_only_its_field(spark):
    line = F.col("s")
    assert _one(spark, K.integer_field(line, 1), "x,2,3") == 2
    assert _one(spark, K.integer_field(line, 1), "1,+02,3,comment with, commas") == 2
    for bad in ["1,,3", "1, 2,3", "1,2.0,3", "1", ""]:
        assert _one(spark, K.integer_field(line, 1), bad) is None, bad
    assert _one(spark, K.integer_field(line, 0), "-5") == -5
    assert _one(spark, K.csv_field(line, 2), "1,2,") == ""
    assert _one(spark, K.strip_trailing_empty_fields(line), "1,2,,") == "1,2"


def test_run_names_round_trip(spark):
    names = ["Bench-hash-sort-skew-8m", "x-sort-reduce-128m", "Bench-sort-sort-64m"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    parts = K.parse_run_name(F.col("name"))
    back = df.select(
        "name",
        K.format_run_name(parts["prefix"], parts["manager"], parts["workload"], parts["size"]).alias("back"),
        K.size_num(parts["size"]).alias("n"),
    ).collect()
    assert all(r["name"] == r["back"] for r in back)
    assert [r["n"] for r in back] == [8, 128, 64]
    assert _one(spark, K.size_tag(F.col("n")), 16, "n int") == "16m"


def test_times_and_units(spark):
    start = _one(spark, K.parse_gmt_time(F.col("s")), "2025-12-07T09:34:25.621GMT")
    assert start == dt.datetime(2025, 12, 7, 9, 34, 25, 621000)
    assert _one(spark, K.parse_end_time(F.col("s")), K.NO_END_TEXT) is None
    row = spark.createDataFrame(
        [("2025-12-07T09:34:25.621GMT", "2025-12-07T09:36:54.457GMT")], "a string, b string"
    ).select(K.duration_sec(K.parse_gmt_time(F.col("a")), K.parse_gmt_time(F.col("b"))).alias("d")).first()
    assert row["d"] == 148.836
    assert _one(spark, K.bytes_to_mib(F.col("b"), 3), 65536, "b long") == 0.062
    assert _one(spark, K.bytes_to_mib(F.col("b")), 1048576 * 3, "b long") == 3.0
