"""Numbers over many partitions, and outputs that reports leave behind."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.numbering import numbered
from fleetlens.plans import exports
from fleetlens.plans.fleet import as_rows


def test_three_million_rows_are_numbered_once(spark):
    n = 3_000_000
    rows = numbered(spark.range(0, n, 1, 61).withColumn("key", F.hash("id")), [F.col("key"), F.col("id")], "no", first=1)
    got = rows.agg(F.count("*"), F.countDistinct("no"), F.min("no"), F.max("no"), F.countDistinct("id")).first()
    assert tuple(got) == (n, n, 1, n, n)


def test_an_empty_table_gets_no_numbers(spark):
    assert numbered(spark.range(0), [F.col("id")], "no").collect() == []


def test_rows_of_a_report_keep_their_null_fields(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "a int, b string")
    rows = as_rows({"one": df}).orderBy("row_no").collect()
    assert [r.row_no for r in rows] == [1, 2]
    assert sorted(r.row for r in rows) == ['{"a":1,"b":null}', '{"a":2,"b":"x"}']


@pytest.mark.parametrize("job, folder, first", [
    (exports.host_approval_metrics_job, "host_approval_metrics", "Computer ID,"),
    (exports.custom_rule_approval_events_job, "custom_rule_approval_events", "EventId,TimeStamp,"),
    (exports.database_error_context_job, "errors", ""),
])
def test_reports_write_their_csv(spark, sf001, job, folder, first):
    pattern = f"{spark.conf.get('spark.checkpoint.dir')}/fleetlens/*/{folder}/part-*"
    before = set(glob.glob(pattern))
    assert job(spark, sf001).count() > 0
    new = set(glob.glob(pattern)) - before
    assert new and all(open(f, encoding="utf-8").readline().startswith(first) for f in new)
