"""Settings, tables and values at the edges: missing, huge, empty or exactly on a limit."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F
from fleetlens.plans import events, exports, retention
from fleetlens.sinks.csv import export_csv, read_csv_text
from fleetlens.sources import ingest
from fleetlens.sources.catalog import Catalog
from fleetlens.sources.schemas import AGENT_EVENTS, SHEPHERD_CONFIGS

AS_OF = dt.datetime(2024, 1, 31)


@pytest.mark.parametrize("days", [None, "999999999999"])
def test_without_a_reachable_cutoff_no_file_is_purged(spark, sf001, days):
    others = Catalog(spark, sf001).table("shepherd_configs").where("name <> 'PurgeAntibodiesPeriodDays'")
    settings = others if days is None else others.union(spark.createDataFrame([("PurgeAntibodiesPeriodDays", days)], SHEPHERD_CONFIGS))
    t = Catalog(spark, sf001).with_table("shepherd_configs", settings)
    assert {r.measure: r.files for r in retention.file_purge_scope(t, AS_OF).collect()}["purgeable"] == 0
    cutoffs = {r.setting: r.cutoff for r in retention.retention_cutoffs(t, AS_OF).collect()}
    assert cutoffs["antibodies"] is None and cutoffs["event_log"] is not None


def test_numbers_keep_every_digit(spark, tmp_path):
    values = [1 / 3_000_000, 1e-25, -1.5e-7, 1.25e20, -12345678.25, 1e7, 0.1, float("inf"), 5e-324]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, d double")
    export_csv(df, f"{tmp_path}/numbers")
    back = {int(r.i): r.d for r in read_csv_text(spark, f"{tmp_path}/numbers", df.columns).collect()}
    assert [float(back[i].replace("Infinity", "inf")) for i in range(len(values))] == values
    assert not any("E" in v for v in back.values()) and back[5] == "10000000"


def test_a_lone_column_keeps_its_missing_values(spark, tmp_path):
    df = spark.createDataFrame([("a",), (None,), ("b",), (None,)], "s string")
    export_csv(df, f"{tmp_path}/one", single_file=True)
    assert open(glob.glob(f"{tmp_path}/one/part-*")[0]).read() == 's\na\n""\nb\n""\n'
    assert sorted(map(str, (r.s for r in read_csv_text(spark, f"{tmp_path}/one", ["s"]).collect()))) == ["None", "None", "a", "b"]


def test_an_empty_log_gives_an_empty_table(spark, sf001, tmp_path):
    spark.createDataFrame([], AGENT_EVENTS).write.parquet(f"{tmp_path}/raw")
    table, quarantine = ingest.event_log_ingest(spark, f"{tmp_path}/raw", Catalog(spark, sf001).subtypes, f"{tmp_path}/out")
    assert table.count() == quarantine.count() == 0 and table.columns == [f.name for f in AGENT_EVENTS.fields]


@pytest.mark.parametrize("radius", [1, 2])
def test_events_near_errors_match_all_pairs(spark, sf001, radius):
    t = Catalog(spark, sf001)
    texts = {r.loc_text: r.event_subtype_id for r in t.subtypes.where("locale_id = 1033").collect()}
    error, other = texts[events.DATABASE_ERROR], next(texts[x] for x in events.ERROR_CONTEXT_SUBTYPES if x != events.DATABASE_ERROR and x in texts)
    second = dt.timedelta(seconds=1)
    moments = [AS_OF - dt.timedelta(days=3, hours=5), AS_OF - dt.timedelta(days=3, hours=1), AS_OF - dt.timedelta(days=6, hours=23)]
    times = [m + sign * dt.timedelta(days=radius) + k * second for m in moments for sign in (-1, 1) for k in (-1, 0, 1)]
    times += [AS_OF - dt.timedelta(hours=h) for h in range(0, 240, 7)]
    rows = [(i, m, 1, error) for i, m in enumerate(moments)] + [(100 + i, m, host, other) for i, m in enumerate(times) for host in (1, 2, None)]
    log = spark.createDataFrame(rows, "event_id long, time timestamp_ntz, host_id long, subtype long")
    for c in AGENT_EVENTS.fields:
        if c.name not in log.columns:
            log = log.withColumn(c.name, F.lit(None).cast(c.dataType))
    got = events.events_near_errors(t.with_table("agent_events", log), AS_OF, ["event_id", "time", "host_id", "subtype"], radius_days=radius)
    near = dt.timedelta(days=radius)
    expected = sorted((i, m, host) for i, m, host, _ in rows if host == 1 and any(abs(m - e) < near for e in moments))
    assert sorted((r.event_id, r.time, r.host_id) for r in got.collect()) == expected
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" not in plan and "Cartesian" not in plan


def test_written_reports_are_computed_once(spark, sf001, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def seen(rows):
        for row in rows:
            computed.add(1)
            yield row

    df = spark.createDataFrame(spark.range(10).selectExpr("id AS event_id", "'x' AS publisher", "'y' AS file_hash").rdd.mapPartitions(seen),
                               "event_id long, publisher string, file_hash string")
    spark.conf.set(exports.EXPORTS_KEY, str(tmp_path))
    try:
        kept = exports.written_reports(spark, {"custom_rule_approval_events": df}, single_file=True)["custom_rule_approval_events"]
    finally:
        spark.conf.unset(exports.EXPORTS_KEY)
    assert kept.count() == 10 and computed.value == 10
    kept.unpersist()
    assert open(glob.glob(f"{tmp_path}/custom_rule_approval_events/part-*")[0]).readline() == "EventId,Publisher,FileHash\n"
