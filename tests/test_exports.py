"""Writers, row caps and time chunks: exact round trips and brute-force checks."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from fleetlens.sinks.csv import export_csv, read_csv_text
from fleetlens.sinks.fixed_width import fixed_width_lines

AS_OF = dt.datetime(2024, 1, 31)


def test_csv_round_trip_of_odd_values(spark):
    # Made-up values for the test: quotes, separators, line breaks, padding, Unicode, NULLs.
    rows = [(1, 'say "hi", then\r\nleave', True, dt.datetime(2024, 1, 2, 3, 4, 5, 678901), bytearray(b"\x01\xab"),
             0.1, None),
            (2, "  padded\t", False, None, None, 1e-20, "Jürgen – ü"),
            (3, "", None, dt.datetime(2024, 1, 31), bytearray(b""), 12345678.5, "a\nb")]
    df = spark.createDataFrame(rows, "id long, s string, b boolean, t timestamp_ntz, x binary, d double, u string")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    export_csv(df, path, single_file=True)
    text = "".join(open(f, encoding="utf-8", newline="").read() for f in sorted(glob.glob(path + "/part-*")))
    assert not text.startswith("﻿")
    assert text.startswith("id,s,b,t,x,d,u\n")
    assert '"say ""hi"", then\r\nleave"' in text
    assert "  padded\t" in text and '"  padded' not in text
    back = {r.id: r for r in read_csv_text(spark, path, df.columns).collect()}
    assert back["1"].s == 'say "hi", then\r\nleave' and back["1"].b == "1"
    assert back["1"].t == "2024-01-02 03:04:05.678" and back["1"].x == "0x01AB"
    assert back["2"].s == "  padded\t" and back["2"].b == "0" and back["2"].t is None
    assert back["2"].d == "0.00000000000000000001" and back["2"].u == "Jürgen – ü"
    assert back["3"].d == "12345678.5"
    assert back["3"].u == "a\nb"


def test_fixed_width_layout(spark):
    # Made-up rows: a NULL, a tab and a line break inside a value.
    df = spark.createDataFrame([("b", 10), (None, 2), ("tab\there\nx", 300)], "name string, n long")
    lines = [r.text for r in fixed_width_lines(df, [F.col("n").asc()]).orderBy("line_no").collect()]
    assert lines == ["name       n  ",
                     "---------- ---",
                     "NULL       2  ",
                     "b          10 ",
                     "tab here x 300"]
