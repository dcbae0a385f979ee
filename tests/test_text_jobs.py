"""The keyed text jobs: results against SQL, written output, and job failure on bad input."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skewkit.operators import ordering
from skewkit.operators.lines import parse_pairs
from skewkit.plans import text_jobs as tj
from skewkit.sources import text
from tests.conftest import assert_frames_match, assert_matches_sql, duck, to_pandas

SQL_CASES = [
    ("reduce_workload", tj.REDUCE_WORKLOAD_SQL, None),
    ("sort_workload", tj.SORT_WORKLOAD_SQL, ["position", "sort_key"]),
    ("sort_skew_workload", tj.SORT_SKEW_WORKLOAD_SQL, ["position", "sort_key"]),
    ("pair_reduce_job", tj.PAIR_TOTALS_SQL, None),
    ("pair_group_job", tj.PAIR_TOTALS_SQL, None),
    ("parse_record_lines", tj.PARSE_RECORD_LINES_SQL, None),
    ("parse_pair_lines", tj.PARSE_PAIR_LINES_SQL, None),
    ("pair_key_skew_profile", tj.PAIR_KEY_SKEW_PROFILE_SQL, None),
]


@pytest.mark.parametrize("name,sql,columns", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, sql, columns):
    base = request.getfixturevalue(folder)
    assert_matches_sql(getattr(tj, name)(spark, base), sql, base, columns)


def test_sort_keeps_every_line_unchanged(spark, sf001):
    got = to_pandas(tj.sort_skew_workload(spark, sf001).select("line"))
    expected = duck(sf001).sql("SELECT line FROM record_lines").df()
    assert_frames_match(got, expected.astype(object))


def _lines(spark, scratch, name, rows):
    path = os.path.join(scratch, name)
    spark.createDataFrame([(r,) for r in rows], "value string").coalesce(1).write.text(path)
    return path


def test_reduce_counts_and_writes_pairs(spark, scratch):
    path = _lines(spark, scratch, "reduce-in", ["x,+07,3", "1,007,3,extra", "2,7,", "3,-2,1", "4,-2,9"])
    out = os.path.join(scratch, "reduce-out")
    tj.run_keyed_job(spark, path, out, "reduce")
    written = sorted(r["value"] for r in spark.read.text(out).collect())
    assert written == ["(-2,2)", "(7,3)"]


# Made-up malformed lines for the test.
@pytest.mark.parametrize(
    "bad",
    ["1,,3", "1, 2,3", "1,2.0,3", "1", "", "1,99999999999999999999,3"],
)
def test_reduce_fails_on_bad_field(spark, scratch, bad):
    path = _lines(spark, scratch, f"bad-{abs(hash(bad))}", ["1,2,3", bad])
    out = os.path.join(scratch, f"bad-out-{abs(hash(bad))}")
    with pytest.raises(Exception):
        tj.run_keyed_job(spark, path, out, "reduce")
    assert not os.path.exists(os.path.join(out, "_SUCCESS"))


def test_unknown_workload_fails(spark, scratch):
    path = _lines(spark, scratch, "unknown-in", ["1,2,3"])
    with pytest.raises(ValueError):
        tj.run_keyed_job(spark, path, os.path.join(scratch, "unknown-out"), "shuffle")
    with pytest.raises(ValueError):
        tj.run_pair_job(spark, path, os.path.join(scratch, "unknown-out2"), "sum")


def test_output_folder_must_be_new(spark, scratch):
    path = _lines(spark, scratch, "exists-in", ["1,2,3"])
    out = os.path.join(scratch, "exists-out")
    tj.run_keyed_job(spark, path, out, "sort")
    with pytest.raises(PySparkException):
        tj.run_keyed_job(spark, path, out, "sort")


def test_sort_orders_numerically_and_keeps_text(spark, scratch):
    rows = ["10,1,1", "9,1,1", "-1,1,1", "+2,1,1", "0002,5,5"]
    path = _lines(spark, scratch, "sort-in", rows)
    out = os.path.join(scratch, "sort-out")
    tj.run_keyed_job(spark, path, out, "sort")
    got = [r["line"] for r in ordering.read_text_in_written_order(spark, out).orderBy("position").collect()]
    assert got[0] == "-1,1,1" and got[-2:] == ["9,1,1", "10,1,1"]
    assert sorted(got[1:3]) == ["+2,1,1", "0002,5,5"]


def test_sorted_part_files_are_in_global_order(spark, scratch):
    rows = [f"{i},{i % 7},{1 if i % 3 else i}" for i in range(5000, 0, -1)]
    path = _lines(spark, scratch, "many-in", rows)
    out = os.path.join(scratch, "many-out")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tj.run_keyed_job(spark, path, out, "sort-skew")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    assert len(files) > 1
    keys = []
    for name in files:
        with open(os.path.join(out, name)) as handle:
            keys += [int(line.split(",")[2]) for line in handle.read().splitlines()]
    assert keys == sorted(keys) and len(keys) == 5000


def test_pair_parsing_rules(spark, scratch):
    good = _lines(spark, scratch, "pairs-in", ["1,2,", "1,2147483647", "+01,5,,", "-3,-4"])
    out = os.path.join(scratch, "pairs-out")
    tj.run_pair_job(spark, good, out, "group")
    got = dict((r["key"], r["value"]) for r in text.read_pairs(spark, out).collect())
    assert got == {1: 2147483654, -3: -4}
    # Made-up malformed pair lines for the test.
    for bad in ["1,2,3", "1", "a,2", "1 ,2", ",1,2"]:
        path = _lines(spark, scratch, f"pairs-bad-{abs(hash(bad))}", ["1,2", bad])
        with pytest.raises(Exception):
            parse_pairs(text.read_lines(spark, path)).collect()


def test_parse_fields_validates_even_when_columns_are_dropped(spark):
    from skewkit.operators.lines import parse_fields

    df = spark.createDataFrame([("1,2,3",), ("1,x,3",)], "line string")
    with pytest.raises(Exception):
        parse_fields(df, {"id": 0, "value": 1, "skew_key": 2}).select("id").count()
    ok = spark.createDataFrame([("1,2,3,",), ("+4,0005,-6,x,y",)], "line string")
    assert parse_fields(ok, {"id": 0, "value": 1, "skew_key": 2}).orderBy("id").collect() == [
        (1, 2, 3),
        (4, 5, -6),
    ]


def test_command_line(spark, scratch):
    path = _lines(spark, scratch, "cli-in", ["3,1,1", "1,1,1", "2,1,1"])
    out = os.path.join(scratch, "cli-out")
    assert tj.main(["keyed", path, out, "sort"]) == 0
    got = [r["line"] for r in ordering.read_text_in_written_order(spark, out).orderBy("position").collect()]
    assert got == ["1,1,1", "2,1,1", "3,1,1"]
    assert tj.main(["keyed", path]) == 2


def _reference_field(line: str, index: int):
    """Plain-Python statement of a strict integer field: sign, digits, 64 bits."""
    fields = line.split(",")
    if index >= len(fields):
        return None
    text = fields[index]
    digits = text[1:] if text[:1] in "+-" else text
    if not digits or not digits.isdigit() or not digits.isascii():
        return None
    value = int(text)
    return value if -(2**63) <= value < 2**63 else None


def _reference_pair(line: str):
    fields = line.rstrip(",").split(",")
    if len(fields) != 2:
        return None
    k, v = (_reference_field(f, 0) for f in fields)
    return None if k is None or v is None else (k, v)


def test_parsers_agree_with_plain_python(spark):
    import random

    from skewkit.functions.parsing import integer_field

    # Made-up random lines over an alphabet of digits, signs, commas, blanks and dots.
    rnd = random.Random(11)
    alphabet = "0123456789+-,. ,,9"
    lines = ["".join(rnd.choice(alphabet) for _ in range(rnd.randrange(0, 14))) for _ in range(3000)]
    lines += ["9223372036854775807,-9223372036854775808,1", "9223372036854775808,1,1", "+0,-0,00,"]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, line string")
    got = df.select("i", *[integer_field(F.col("line"), j).alias(f"f{j}") for j in range(3)]).collect()
    for row in got:
        for j in range(3):
            assert row[f"f{j}"] == _reference_field(lines[row["i"]], j), (lines[row["i"]], j)
    pairs_ok = [l for l in lines if _reference_pair(l) is not None]
    parsed = parse_pairs(spark.createDataFrame([(l,) for l in pairs_ok], "line string")).collect()
    assert sorted(tuple(r) for r in parsed) == sorted(_reference_pair(l) for l in pairs_ok)


def test_line_sources_and_pair_round_trip(spark, scratch, sf001):
    from skewkit.sources.tables import table_path

    as_parquet = text.read_lines(spark, table_path(sf001, "pair_lines"), "parquet")
    assert as_parquet.columns == ["line"] and as_parquet.count() > 0
    path = _lines(spark, scratch, "fmt-in", ["1,2", "3,4"])
    assert sorted(r["line"] for r in text.read_lines(spark, path).collect()) == ["1,2", "3,4"]
    with pytest.raises(ValueError):
        text.read_lines(spark, path, "orc")
    pairs = spark.createDataFrame([(-5, 2**40), (7, -1)], "k bigint, t bigint")
    out = os.path.join(scratch, "pairs-round-trip")
    text.write_pairs(pairs, "k", "t", out)
    assert sorted(tuple(r) for r in text.read_pairs(spark, out, "k", "t").collect()) == [(-5, 2**40), (7, -1)]
