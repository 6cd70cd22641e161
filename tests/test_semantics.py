"""Worked examples of the report rules, sketch accuracy and plan shape."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import delivery, hosts
from fleetlens.plans import events as E
from fleetlens.sources.catalog import Catalog


@pytest.mark.parametrize("queue,cache,expected", [(1, 8, 87), (0, 0, 0), (0, 5, 100), (6, 5, 0),
                                                  (None, 5, None), (0, None, None)])
def test_cache_sync_examples(spark, queue, cache, expected):
    df = spark.createDataFrame([(queue, cache)], "q long, c long")
    got = df.select(hosts.cache_sync(F.lit(0), F.lit(0), F.col("q"), F.col("c")).alias("s")).first().s
    assert got == expected


def test_sync_flag_decides_even_without_sizes(spark):
    df = spark.createDataFrame([(None, None)], "q long, c long")
    assert df.select(hosts.cache_sync(F.lit(1), F.lit(0), F.col("q"), F.col("c")).alias("s")).first().s == 0


def test_enforcement_classification(spark):
    df = spark.createDataFrame([(t,) for t in [
        "Execution block (unapproved file)", "Execution prompt blocked (unapproved file)",
        "Execution prompt (unapproved file)", "Write block (unapproved process)",
        "Process termination (banned process)", "Execution prompt allowed (unapproved file)"]], "subtype_text string")
    got = [(r.o, r.c) for r in df.select(E.enforcement_outcome(F.col("subtype_text")).alias("o"),
                                         E.enforcement_category(F.col("subtype_text")).alias("c")).collect()]
    assert got == [("Blocked", "Execution"), ("Blocked (prompt)", "Execution"), ("Prompted", "Execution"),
                   ("Blocked", "Write"), ("Blocked", "Termination"), ("Allowed", "Execution")]
    kept = df.filter(E.enforcement_predicate()).count()
    assert kept == 5


def test_distinct_host_sketches_are_exact_when_small(spark, sf001):
    t = Catalog(spark, sf001)
    approx = {r.day: r.hosts_approx for r in delivery.daily_distinct_hosts_approx(t).collect()}
    exact = {r.day: r.n for r in t.events.groupBy(F.to_date("date_created").alias("day"))
             .agg(F.countDistinct("host_id").alias("n")).collect()}
    for day, n in exact.items():
        assert approx[day] == n if n < 100 else abs(approx[day] - n) <= 0.05 * n


def test_delay_quantiles_are_observed_delays_of_right_rank(spark, sf001):
    t = Catalog(spark, sf001)
    q = {r.day: r for r in delivery.event_delay_quantiles_approx(t).collect()}
    ev = t.events.select(F.to_date("date_created").alias("day"),
                         delivery.delay_seconds(t.events).alias("d")).collect()
    by_day: dict = {}
    for r in ev:
        by_day.setdefault(r.day, []).append(r.d)
    for day, ds in by_day.items():
        ds.sort()
        n = len(ds)
        for p, v in ((0.5, q[day].p50), (0.95, q[day].p95), (0.99, q[day].p99)):
            assert v in ds
            ranks = [i + 1 for i, x in enumerate(ds) if x == v]
            assert min(abs(r - p * n) for r in ranks) <= max(1, 0.01 * n) + 1
        assert q[day].max_delay == ds[-1]


def test_time_filter_reaches_the_scan(spark, sf001):
    t = Catalog(spark, sf001)
    plan = E.block_summary(t, dt.datetime(2024, 1, 31))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time," in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "CartesianProduct" not in plan


def test_conform_casts_and_fills(spark):
    from fleetlens.sources.catalog import conform
    from fleetlens.sources.schemas import HOST_GROUPS
    raw = spark.createDataFrame([("3", "P1")], "HOST_GROUP_ID string, Name string")
    out = conform(raw, HOST_GROUPS)
    assert out.columns == ["host_group_id", "name", "date_tracking_disabled"]
    assert out.first().host_group_id == 3 and out.first().date_tracking_disabled is None
