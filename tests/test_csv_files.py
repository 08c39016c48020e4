"""CSV files cut into many small blocks, against Python's csv module. All texts are made up for the tests."""

from __future__ import annotations

import csv
import io
import random
import re

import pytest

from postingkit.sources.csv_files import read_csv_files


@pytest.fixture
def small_blocks(spark):
    """Blocks of a few lines, so that quoted fields reach over their ends."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(n) for n in names]
    for n in names:
        spark.conf.set(n, "64")
    yield
    for n, value in zip(names, before):
        spark.conf.set(n, value)


def _write(path, text):
    path.write_bytes(text.encode())


def _fields(chance):
    parts = ["a", ",", '"', "\n", "\r\n", "\r", "é", " ", " ", "x" * 90, "\n\n\n", '""', '",\n"']
    return "".join(chance.choices(parts, k=chance.choice([0, 1, 2, 3, 12])))


def test_records_across_blocks_match_python(spark, small_blocks, tmp_path):
    chance = random.Random(8)
    expected = []
    for number, end in enumerate(["\n", "\r\n", "\n"]):
        rows = [[f"{number}-{i}", _fields(chance), _fields(chance)] for i in range(150)]
        out = io.StringIO(newline="")
        writer = csv.writer(out, lineterminator=end)
        writer.writerow(["Job ID", "B-1", "C 2"] if number else ["c 2", "JOB ID", "b/1"])
        writer.writerows(rows if number else [[c, i, b] for i, b, c in rows])
        _write(tmp_path / f"{number}.csv", ("﻿" if number else "\n\r\n") + out.getvalue())
        expected += [tuple(x or None for x in r) for r in rows]
    _write(tmp_path / "empty.csv", "")
    got = read_csv_files(spark, str(tmp_path), ["job_id", "b_1", "c_2"])
    assert got.columns == ["source_file", "job_id", "b_1", "c_2"]
    assert spark.read.text(str(tmp_path / "1.csv")).rdd.getNumPartitions() > 50
    assert sorted((tuple(r)[1:] for r in got.collect()), key=str) == sorted(expected, key=str)


def test_one_record_over_many_blocks_and_an_open_quote(spark, small_blocks, tmp_path):
    long = "\n".join(f'line {i}, "quoted"' for i in range(300))
    _write(tmp_path / "a.csv", 'x,y\n1,"' + long.replace('"', '""') + '"\n2,z"z\n3,"never closed\n4,5\n')
    rows = {r["x"]: r["y"] for r in read_csv_files(spark, str(tmp_path / "a.csv"), ["x", "y"]).collect()}
    assert rows["1"] == long and rows["2"] == 'z"z' and set(rows) == {"1", "2", "3"}


def test_lines_are_joined_where_they_are_read(spark, tmp_path):
    text = "x,y\n" + "".join(f'{i},"a\n{i},""b""\n\n"\n' for i in range(50))
    _write(tmp_path / "a.csv", text)
    _write(tmp_path / "b.csv", "y,x\n,7\n")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "3")
    try:
        records = read_csv_files(spark, str(tmp_path), ["x", "y"])
        got = sorted((int(r["x"]), r["y"]) for r in records.collect() if r["source_file"].endswith("a.csv"))
    finally:
        spark.conf.set(setting, before)
    assert got == [(i, f'a\n{i},"b"\n\n') for i in range(50)]
    # The lines of a block would fill a task's memory if they were shuffled and sorted.
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\([^)]*block", plan)


def test_faulty_files_fail_with_their_names(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_csv_files(spark, str(tmp_path / "missing"), ["x"])
    _write(tmp_path / "short.csv", "x,z\n1,2\n")
    with pytest.raises(Exception, match=r"'y' is missing in .*short\.csv"):
        read_csv_files(spark, str(tmp_path / "short.csv"), ["x", "y"]).collect()
    _write(tmp_path / "twice.csv", "x,Job ID,job-id\n1,2,3\n")
    with pytest.raises(Exception, match=r"'Job ID' and 'job-id' both normalize to 'job_id' in .*twice\.csv"):
        read_csv_files(spark, str(tmp_path / "twice.csv"), ["x"]).collect()
    _write(tmp_path / "head.csv", 'x,"y\ny"\n1,2\n')
    with pytest.raises(Exception, match=r"doesn't end on its line, in .*head\.csv"):
        read_csv_files(spark, str(tmp_path / "head.csv"), ["x"]).collect()
