"""Checks of written files, on small hand-worked inputs. All lines are made up for the tests."""

from __future__ import annotations

import os
import tempfile

import pytest

from skewkit.operators import generate
from skewkit.plans import output_checks
from skewkit.plans.text_jobs import run_join_job
from tests.conftest import assert_matches_sql


def new_folder(scratch: str) -> str:
    return tempfile.mkdtemp(prefix="checks-", dir=scratch)


def write(folder: str, name: str, lines: list[str]) -> None:
    with open(f"{folder}/{name}", "w") as file:
        file.writelines(f"{line}\n" for line in lines)


def test_untouched_output_is_valid(spark, sf0001, odd):
    for base in (sf0001, odd):
        assert_matches_sql(output_checks.workload_output_check(spark, base), output_checks.WORKLOAD_OUTPUT_CHECK_SQL, base)


@pytest.mark.parametrize(
    "parts, marker, expected",
    [
        ([["1,5,7", "2,5,1"], ["2,5,1", "3,6,7"]], True, (True, 4, 4, 0, 0, 0, True)),
        ([["1,5,7", "2,5,1"], ["2,5,1", "3,6,7"]], False, (False, 4, 4, 0, 0, 0, False)),
        ([["1,5,7", "2,5,1"], ["3,6,7"]], True, (True, 4, 3, 1, 0, 0, False)),
        ([["1,5,7", "2,5,1"], ["2,5,1", "2,5,1", "3,6,8"]], True, (True, 4, 5, 1, 2, 0, False)),
        # Out of order across two files and a line without a key, which is passed over.
        ([["2,5,1", "3,6,7", "x"], ["1,5,7", "2,5,1"]], True, (True, 4, 5, 0, 1, 1, False)),
        ([[]], True, (True, 4, 0, 4, 0, 0, False)),
    ],
)
def test_damaged_output_shows(spark, scratch, monkeypatch, parts, marker, expected):
    monkeypatch.setattr(output_checks, "_CHUNK_LINES", 2)
    folder = new_folder(scratch)
    for number, lines in enumerate(parts):
        write(folder, f"part-{number:05d}-x-c000.txt", lines)
    if marker:
        write(folder, "_SUCCESS", [])
    lines = spark.createDataFrame([("1,5,7",), ("2,5,1",), ("3,6,7",), ("2,5,1",)], "line string")
    assert tuple(output_checks.check_output(spark, lines, "sort", folder).first())[1:] == expected


def test_each_dataset_of_a_ladder_begins_the_next(spark, scratch):
    folder = f"{new_folder(scratch)}/ladder"
    generate.write_ladder(generate.generate_ladder(spark, [3000, 5000, 20_000]), folder)
    rows = {1: 3000, 2: 5000, 4: 20_000}
    found = output_checks.check_ladder(spark, folder, rows).orderBy("size_num").collect()
    assert [(r["size_num"], r["rows"], r["is_prefix"]) for r in found] == [(1, 3000, True), (2, 5000, True), (4, 20_000, None)]
    assert all(abs(r["hot_share"] - 0.815) < 0.03 for r in found)
    # One value of the middle dataset is changed, so it neither continues the first nor begins the last.
    (part,) = [f for f in os.listdir(f"{folder}/size_tag=5000") if f.startswith("part-00000")]
    with open(f"{folder}/size_tag=5000/{part}") as file:
        lines = file.read().splitlines()
    first = lines[0].split(",")
    write(f"{folder}/size_tag=5000", part, [f"{first[0]},-1,{first[2]}", *lines[1:]])
    os.remove(f"{folder}/size_tag=5000/.{part}.crc")
    found = output_checks.check_ladder(spark, folder, rows).orderBy("size_num").collect()
    assert [r["is_prefix"] for r in found] == [False, False, None]


def test_join_attaches_totals_and_fails_whole_on_a_bad_line(spark, scratch):
    folder = new_folder(scratch)
    write(folder, "records", ["1,10,7", "2,20,+7,note", "3,30,8", "3,30,8"])
    write(folder, "pairs", ["7,5", "007,-2,", "9,1"])
    run_join_job(spark, f"{folder}/records", f"{folder}/pairs", f"{folder}/out")
    found = sorted(r[0] for r in spark.read.text(f"{folder}/out").collect())
    assert found == ["1,10,7,2,3", "2,20,7,2,3", "3,30,8,0,0", "3,30,8,0,0"]
    write(folder, "bad", ["7,5", "7,x"])
    for records, pairs in (("records", "bad"), ("bad", "pairs")):
        with pytest.raises(Exception, match="not a pair|malformed"):
            run_join_job(spark, f"{folder}/{records}", f"{folder}/{pairs}", f"{folder}/failed-{pairs}")
        assert not spark.read.text(folder, pathGlobFilter="part-*", recursiveFileLookup=True).select(
            "_metadata.file_path").where(f"file_path like '%failed-{pairs}%'").count()
