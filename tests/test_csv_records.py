"""CSV files read in ranges give the rows that were written."""

import csv
import os
import random

import pytest

from metricweave.sources.csv_records import leaves_open
from metricweave.sources.tables import read_csv

# Fields made up for these tests: line breaks, quotes, commas and odd spaces inside texts.
FIELDS = ["plain", "", "a,b", "line\nbreak", "\n\n", 'say "hi"', '"', "é ü 日本", " padded ", "\r\nwindows", '",\n"', "12", "x" * 300]


def write_csv(path, rows, **style):
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, **style)
        writer.writerow(["id", "first text", "second", "third"])
        writer.writerows(rows)


@pytest.fixture
def small_ranges(spark):
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("style", [{"lineterminator": "\n"}, {"lineterminator": "\r\n"}, {"quoting": csv.QUOTE_ALL, "lineterminator": "\n"}])
def test_ranges_give_every_record(spark, tmp_path, small_ranges, style):
    draw = random.Random(7)
    rows = [[f"{k}-{i}", *(draw.choice(FIELDS) for _ in range(3))] for k in range(3) for i in range(200)]
    os.mkdir(tmp_path / "files")
    for k in range(3):
        write_csv(tmp_path / "files" / f"{k}.csv", rows[k * 200:k * 200 + 200], **style)
    path = str(tmp_path / "files")
    assert spark.read.text(path).rdd.getNumPartitions() > 20
    got = read_csv(spark, path)
    assert got.columns == ["id", "first text", "second", "third"]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(repr(tuple(value or None for value in row)) for row in rows)


def test_text_longer_than_a_range(spark, tmp_path, small_ranges):
    long = "line, \n" * 1000
    write_csv(tmp_path / "long.csv", [["1", "a", long, "b"], ["2", "c", "d", "e"]])
    assert {tuple(r) for r in read_csv(spark, str(tmp_path / "long.csv")).collect()} == {(1, "a", long, "b"), (2, "c", "d", "e")}


def test_files_without_records(spark, tmp_path):
    write_csv(tmp_path / "header.csv", [])
    found = read_csv(spark, str(tmp_path / "header.csv"))
    assert found.columns == ["id", "first text", "second", "third"] and found.count() == 0


def test_unclosed_text_is_an_error(spark, tmp_path):
    (tmp_path / "broken.csv").write_text('a,b\n1,"never closed\n2,3\n')
    with pytest.raises(Exception, match="never closed"):
        read_csv(spark, str(tmp_path / "broken.csv")).collect()


@pytest.mark.parametrize("line, from_outside, from_inside", [
    ("a,b", False, True), ('a,"b', True, False), ('a,"b"', False, False), ('5" disk,b', False, False), ('"a""', True, False),
    ('"a"",b', True, False), ('x","y', True, True), ('"', True, False), ('","', False, True), ('""', False, True), ("", False, True)])
def test_line_ends_inside_a_text(line, from_outside, from_inside):
    assert (leaves_open(line, False), leaves_open(line, True)) == (from_outside, from_inside)
