"""The records of large CSV files, read by many tasks at once.

A quoted text may hold line breaks, so where a record begins depends on everything before it.
Here a file is read in ranges, side by side, without knowing that:

1. For every line it is worked out what follows if its range begins outside a quoted text, and
   what if it begins inside one: whether the line begins inside, and with which line its record
   began.  The lines are written with both answers.
2. What a whole range does to either beginning is one row.  Going through these few rows in
   order tells how each range really begins.
3. Lines that are records of their own, nearly all, are ready.  The others are joined.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricweave.operators.joins import small_side
from metricweave.sources.sinks import write_table

# A quoted text ends at a quote that isn't doubled; what follows up to the comma is plain.
_CLOSED = r'(?:[^"]|"")*+"[^,]*+'
_FIELDS = rf'(?:(?:"{_CLOSED}|(?!")[^,]*+)(?:,|\Z))*+'
_OPEN_AFTER_OUTSIDE = re.compile(rf'{_FIELDS}"', re.DOTALL).match
_CLOSE = re.compile(_CLOSED, re.DOTALL).match

# Both answers for a line: 0 if its range begins outside a quoted text, 1 if inside.
_ANSWERS = {"inside": "boolean", "after": "boolean", "record": "long"}
_LINES = "file long, range long, line long, text string, " + ", ".join(f"{name}{k} {kind}" for name, kind in _ANSWERS.items() for k in (0, 1))


def leaves_open(line: str, inside: bool) -> bool:
    """Whether a line ends inside a quoted text."""
    if inside:
        closed = _CLOSE(line)
        if not closed:
            return True
        line = line[closed.end():]
        if not line:
            return False
        line = line[1:]
    return _OPEN_AFTER_OUTSIDE(line) is not None


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place, states, records, line = None, [False, True], [-1, -1], 0
    for batch in batches:
        files, ranges = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        cuts = np.flatnonzero((np.diff(files) != 0) | (np.diff(ranges) != 0)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(files)]):
            if start == end:
                continue
            if place != (files[start], ranges[start]):
                place, states, records, line = (files[start], ranges[start]), [False, True], [-1, -1], 0
            part = batch.slice(start, end - start)
            texts = part.column(2)
            quoted = np.flatnonzero(pc.match_substring(texts, '"').to_numpy(zero_copy_only=False))
            inside, after = [], []
            lines = np.arange(line, line + end - start)
            for k in (0, 1):
                # A line without quotes ends as it begins, so only the others are looked at.
                now = np.empty(len(lines) + 1, dtype=bool)
                begin, state = 0, states[k]
                for i in quoted.tolist():
                    now[begin:i + 1] = state
                    begin, state = i + 1, leaves_open(texts[i].as_py(), state)
                now[begin:] = state
                states[k] = bool(state)
                inside.append(now[:-1])
                after.append(now[1:])
            begun = [np.maximum(np.maximum.accumulate(np.where(x, -1, lines)), last) for x, last in zip(inside, records)]
            records, line = [int(b[-1]) for b in begun], line + len(lines)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(lines), texts, *map(pa.array, inside + after + begun)],
                names=["file", "range", "line", "text", *(f"{name}{k}" for name in _ANSWERS for k in (0, 1))])


def _range_starts(lines: DataFrame) -> DataFrame:
    """Per range: whether it begins inside a quoted text, and the record that is open there."""
    last = F.struct(F.array("after0", "after1").alias("after"), F.array("record0", "record1").alias("record"))
    ends = lines.groupBy("file", "range").agg(F.max_by(last, "line").alias("end"))

    def carried(ranges: pd.DataFrame) -> pd.DataFrame:
        inside, record, rows = False, (-1, -1), []
        for file, start, after, begun in ranges.sort_values("range")[["file", "range", "after", "record"]].itertuples(index=False):
            rows.append((file, start, inside, *record))
            if begun[int(inside)] >= 0:
                record = (start, begun[int(inside)])
            inside = bool(after[int(inside)])
        if inside:
            raise ValueError(f"a quoted text is never closed; its record begins with line {record[1]} after byte {record[0]}")
        return pd.DataFrame(rows, columns=["file", "range", "starts_inside", "open_range", "open_line"])

    return ends.select("file", "range", "end.after", "end.record").groupBy("file").applyInPandas(
        carried, "file long, range long, starts_inside boolean, open_range long, open_line long")


def _joined(lines: DataFrame, starts: DataFrame) -> DataFrame:
    """Records from marked lines: file, range, line and text."""
    inside, after, record = (F.when(F.col("starts_inside"), F.col(f"{name}1")).otherwise(F.col(f"{name}0")) for name in _ANSWERS)
    placed = lines.join(starts, ["file", "range"]).select(
        "file", F.when(record >= 0, F.col("range")).otherwise(F.col("open_range")).alias("begin"),
        F.when(record >= 0, record).otherwise(F.col("open_line")).alias("record"), "range", "line", "text", (inside | after).alias("shared"))
    whole = placed.filter("not shared").select("file", "range", "line", "text")
    joined = (placed.filter("shared").groupBy("file", "begin", "record")
              .agg(F.array_sort(F.collect_list(F.struct("range", "line", "text"))).alias("parts"))
              .select("file", F.col("begin").alias("range"), F.col("record").alias("line"), F.array_join("parts.text", "\n").alias("text")))
    text = F.when(F.endswith("text", F.lit("\r")), F.expr("left(text, length(text) - 1)")).otherwise(F.col("text"))  # ended with \r\n
    return whole.unionByName(joined).withColumn("text", text).filter("text <> ''")


def csv_records(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Column names from the header, and all other records of UTF-8 CSV files: file (a hash of
    its name), range and line (where the record begins) and text.

    Every file has a header, which must lie in its first range.  Records keep their line
    breaks; empty lines between them are left out.  A quoted text that is never closed raises
    an error.  Without any line there are no names."""
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("range"), F.col("value").alias("text"))
    lines = write_table(raw.mapInArrow(_marked, _LINES), "csv_lines")
    starts = small_side(write_table(_range_starts(lines), "csv_ranges"))
    headers = write_table(_joined(lines.filter("range = 0"), starts).groupBy("file", "range").agg(
        F.min("line").alias("line"), F.min_by("text", "line").alias("header")), "csv_headers")
    first = headers.orderBy("file").first()
    names = next(csv.reader([first["header"].removeprefix("\ufeff")])) if first else []
    return names, _joined(lines, starts).join(small_side(headers.drop("header")), ["file", "range", "line"], "left_anti")
