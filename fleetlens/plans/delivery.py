"""Event delivery monitoring: late, early, repeated and re-sent deliveries,
per-host traffic, and approximate daily statistics.

Every report groups by the received day (or event day) with partial
aggregation; approximate figures use mergeable sketches (HLL for distinct
hosts, GK summaries for delay quantiles) so they can be rolled up further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.chunks import ntz_micros
from fleetlens.plans import events as E
from fleetlens.plans import rules as RP
from fleetlens.plans.clock import reporting_time
from fleetlens.sources.catalog import Catalog

SKETCH_LG_K = 12
# Rank accuracy of the delay quantiles: 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10_000
LATE_AFTER_SECONDS = 3600


def delay_seconds(ev: DataFrame) -> F.Column:
    return (ntz_micros(F.col("date_created")) - ntz_micros(F.col("time"))) / F.lit(1_000_000.0)


def late_arrival_report(t: Catalog) -> DataFrame:
    ev = t.events.select("time", "date_created")
    d = delay_seconds(ev)
    return (ev.withColumn("_d", d).groupBy(F.to_date("date_created").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("_d") > LATE_AFTER_SECONDS).alias("late"),
                 F.count_if(F.col("date_created") < F.col("time")).alias("early"),
                 (F.max("_d") / F.lit(3600.0)).alias("max_delay_hours")))


def duplicate_event_audit(t: Catalog) -> DataFrame:
    """Per received day: rows, exact repeats, and re-sent deliveries.

    Deliveries are (event_id, date_created) pairs; a delivery is re-sent when
    the same event_id was delivered earlier. Every event_id has exactly one
    first delivery, so re-sent deliveries of a day are its deliveries minus
    the first deliveries that fall on it. Both are plain aggregates (no
    window over an event_id), so a heavily repeated event cannot overload
    one task.
    """
    ev = t.events.select("event_id", "date_created")
    deliveries = ev.groupBy("event_id", "date_created").agg(F.count(F.lit(1)).alias("_copies"))
    per_day = deliveries.groupBy(F.to_date("date_created").alias("day")).agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("_deliveries"))
    firsts = (ev.groupBy("event_id").agg(F.min("date_created").alias("_first"))
              .groupBy(F.to_date("_first").alias("day")).agg(F.count(F.lit(1)).alias("_firsts")))
    return per_day.join(firsts, "day", "left").select(
        "day", "rows", (F.col("rows") - F.col("_deliveries")).alias("exact_repeats"),
        (F.col("_deliveries") - F.coalesce("_firsts", F.lit(0))).alias("resent"))


def host_daily_event_volume(t: Catalog) -> DataFrame:
    ev = t.events.select("host_id", "time")
    per_host = ev.groupBy(F.to_date("time").alias("day"), "host_id").agg(
        F.count(F.lit(1)).alias("events"))
    per_day = ev.groupBy(F.to_date("time").alias("day")).agg(F.count(F.lit(1)).alias("_day_events"))
    hosts = t.hosts.select("host_id", F.col("hostname").alias("computer"))
    return (per_host.join(per_day, "day").join(hosts, "host_id", "left")
            .select("day", "host_id", "computer", "events",
                    (F.col("events") / F.col("_day_events")).alias("share")))


def daily_distinct_hosts_approx(t: Catalog) -> DataFrame:
    """Distinct reporting hosts per received day from HLL sketches (exact for small days)."""
    ev = t.events.select("host_id", "date_created")
    return ev.groupBy(F.to_date("date_created").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("host_id", SKETCH_LG_K)).alias("hosts_approx"))


def event_delay_quantiles_approx(t: Catalog) -> DataFrame:
    ev = t.events.select("time", "date_created")
    ev = ev.withColumn("_d", delay_seconds(ev))
    q = F.percentile_approx("_d", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (ev.groupBy(F.to_date("date_created").alias("day"))
            .agg(q.alias("_q"), F.max("_d").alias("max_delay"))
            .select("day", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99"), "max_delay"))


def rule_approval_totals(t: Catalog, as_of) -> DataFrame:
    """Four-week approvals for every active custom rule, zero when it approved nothing."""
    names = RP.active_custom_rules(t).select(F.col("name").alias("rule_name")).distinct()
    daily = E.rule_approvals_daily(t, as_of)
    per_rule = daily.groupBy(F.col("rule").alias("rule_name")).agg(
        F.sum("count").alias("approvals"), F.countDistinct("day").alias("days_active"))
    z = F.lit(0).cast("long")
    return names.join(per_rule, "rule_name", "left").select(
        "rule_name", F.coalesce("approvals", z).alias("approvals"),
        F.coalesce("days_active", z).alias("days_active"))


# ---------------------------------------------------------------- jobs

def late_arrival_report_job(spark: SparkSession, source: str) -> DataFrame:
    return late_arrival_report(Catalog(spark, source))


def duplicate_event_audit_job(spark: SparkSession, source: str) -> DataFrame:
    return duplicate_event_audit(Catalog(spark, source))


def host_daily_event_volume_job(spark: SparkSession, source: str) -> DataFrame:
    return host_daily_event_volume(Catalog(spark, source))


def daily_distinct_hosts_approx_job(spark: SparkSession, source: str) -> DataFrame:
    return daily_distinct_hosts_approx(Catalog(spark, source))


def event_delay_quantiles_approx_job(spark: SparkSession, source: str) -> DataFrame:
    return event_delay_quantiles_approx(Catalog(spark, source))


def rule_approval_totals_job(spark: SparkSession, source: str) -> DataFrame:
    t = Catalog(spark, source)
    return rule_approval_totals(t, reporting_time(spark))


# Reference SQL (DuckDB) stating what each report returns.

LATE_ARRIVAL_REPORT_SQL = r"""
SELECT CAST(date_created AS DATE) AS day, count(*) AS rows,
  count(*) FILTER (WHERE epoch_us(date_created) - epoch_us(time) > 3600000000) AS late,
  count(*) FILTER (WHERE date_created < time) AS early,
  max((epoch_us(date_created) - epoch_us(time)) / 1000000.0) / 3600.0 AS max_delay_hours
FROM agent_events GROUP BY 1
"""

DUPLICATE_EVENT_AUDIT_SQL = r"""
WITH d AS (
  SELECT event_id, date_created, count(*) AS copies,
         date_created > min(date_created) OVER (PARTITION BY event_id) AS resent
  FROM agent_events GROUP BY event_id, date_created
)
SELECT CAST(date_created AS DATE) AS day, CAST(sum(copies) AS BIGINT) AS rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS exact_repeats, count(*) FILTER (WHERE resent) AS resent
FROM d GROUP BY 1
"""

HOST_DAILY_EVENT_VOLUME_SQL = r"""
WITH p AS (SELECT CAST(time AS DATE) AS day, host_id, count(*) AS events FROM agent_events GROUP BY 1, 2)
SELECT p.day, p.host_id, h.hostname AS computer, p.events,
       p.events / sum(p.events) OVER (PARTITION BY p.day)::DOUBLE AS share
FROM p LEFT JOIN hostmain h ON h.host_id = p.host_id
"""

RULE_APPROVAL_TOTALS_SQL = r"""
WITH a AS (""" + RP.ACTIVE_CUSTOM_RULES_SQL + r"""),
d AS (""" + E.RULE_APPROVALS_DAILY_SQL + r""")
SELECT n.name AS rule_name, coalesce(sum(d.count), 0)::BIGINT AS approvals,
       count(DISTINCT d.day) AS days_active
FROM (SELECT DISTINCT name FROM a) n LEFT JOIN d ON d.rule = n.name
GROUP BY n.name
"""
