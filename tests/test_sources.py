"""Readers and writers: CSV like pandas, Parquet round trips, previews."""

import os
import tempfile

import pandas as pd
from helpers import data_dir
from pyspark.sql import functions as F

from metricweave.sources.schemas import SCHEMAS
from metricweave.sources.sinks import write_table
from metricweave.sources.tables import preview, profile_columns, read_csv, read_table

# Made up for the test: missing-value tokens, a quoted comma, a doubled
# quote, a line break inside quotes and a numeric column with a gap.
CSV_TEXT = '''id,name,score,note
1,alpha,1.5,"plain"
2,NA,,"with, comma"
3,beta,nan,"say ""hi"""
4,None,4,"two
lines"
5,n/a,-2.25,
'''


def _write_csv(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "made_up.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_read_csv_matches_pandas(spark):
    path = _write_csv(CSV_TEXT)
    got = read_csv(spark, path).orderBy("id").toPandas()
    want = pd.read_csv(path)
    assert list(got.columns) == list(want.columns)
    for col in want.columns:
        g, w = got[col].tolist(), want[col].tolist()
        for a, b in zip(g, w):
            if pd.isna(b):
                assert a is None or pd.isna(a), (col, a, b)
            else:
                assert a == b, (col, a, b)


def test_read_csv_with_schema_round_trips_a_table(spark):
    d = data_dir("odd")
    table = read_table(spark, d, "game_payments")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table.write.option("header", True).csv(f"{folder}/payments")
    back = read_csv(spark, f"{folder}/payments", schema=SCHEMAS["game_payments"])
    assert back.exceptAll(table).count() == 0
    assert table.exceptAll(back).count() == 0


def test_write_table_reads_back_and_never_overwrites(spark):
    df = read_table(spark, data_dir("odd"), "fb_campaigns")
    first = write_table(df, "campaign_copy")
    second = write_table(df, "campaign_copy")
    assert first.exceptAll(df).count() == 0 and df.exceptAll(first).count() == 0
    assert first.inputFiles()[0].rsplit("/", 1)[0] != second.inputFiles()[0].rsplit("/", 1)[0]


def test_preview_and_profile(spark):
    df = spark.createDataFrame([(3, "c"), (None, "x"), (1, None), (2, "b")], "k int, v string")
    assert [r.k for r in preview(df, "k", 3).collect()] == [1, 2, 3]
    prof = {r.column_name: (r.position, r.data_type, r.non_missing, r.responses)
            for r in profile_columns(df).collect()}
    assert prof == {"k": (1, "int", 3, 4), "v": (2, "string", 3, 4)}
    blank = profile_columns(df, is_missing=lambda c: F.col(c).cast("string") == "x")
    assert {r.column_name: r.non_missing for r in blank.collect()} == {"k": 4, "v": 3}


def test_csv_keeps_long_ids_and_tells_number_types(spark, tmp_path):
    # Made-up export; the first id is above 2^53.
    (tmp_path / "x.csv").write_text("id,rate,note\n9007199254740993,1.5,a\n7,,NA\n")
    df = read_csv(spark, str(tmp_path / "x.csv"))
    assert [t for _, t in df.dtypes] == ["bigint", "double", "string"]
    assert [tuple(r) for r in df.collect()] == [(9007199254740993, 1.5, "a"), (7, None, None)]
