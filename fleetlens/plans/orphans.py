"""Orphaned dictionary rows: path and name ids no table refers to.

The ids in use form a bitmap, 64 of them to a row. One scan of each referring table sets the bits for
both dictionaries, and tasks combine their bits before the shuffle, so what moves grows with the
dictionaries, not with the events. Each dictionary entry then looks up its own bit.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetlens.operators.numbering import stored
from fleetlens.plans import retention
from fleetlens.plans.clock import reporting_time
from fleetlens.plans.fleet import as_rows
from fleetlens.session import work_dir
from fleetlens.sources.catalog import Catalog

#: The id column of each dictionary. Other tables refer to it under the same name.
DICTIONARIES = {"pathnames": "pathname_id", "filenames": "filename_id"}
#: Tables that keep dictionary entries alive; events also refer to those of the process.
REFERRING = ("antibodies", "antibody_instances", "antibody_instance_groups", "agent_events")


def _bit(entry: Column) -> Column:
    return entry.bitwiseAND(F.lit(63)).cast("int")


def used_entries(t: Catalog, dictionaries: tuple[str, ...] = tuple(DICTIONARIES),
                 referring: tuple[str, ...] = REFERRING) -> DataFrame:
    """(dictionary, word, bits): bit i of a word is set if a table refers to id 64 * word + i."""
    references = None
    for table in referring:
        df = t.table(table)
        ids = [F.struct(F.lit(name).alias("dictionary"), F.col(column).cast("long").alias("entry"))
               for name in dictionaries
               for column in (DICTIONARIES[name], f"process_{DICTIONARIES[name]}") if column in df.columns]
        ids = df.select(F.inline(F.array(*ids))).where("entry IS NOT NULL")
        references = ids if references is None else references.union(ids)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), _bit(F.col("entry")))
    return references.groupBy("dictionary", F.shiftright("entry", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))


def with_use(entries: DataFrame, dictionary: Column, entry: str, used: DataFrame) -> DataFrame:
    """``entries`` with ``in_use``: whether ``used`` holds the id ``entry``. A missing id is not in use."""
    used = used.select(F.col("dictionary").alias("_of"), F.col("word").alias("_word"), F.col("bits").alias("_bits"))
    own = F.col(entry).cast("long")
    return (entries.join(used, (F.col("_of") == dictionary) & (F.col("_word") == F.shiftright(own, 6)), "left")
            .withColumn("in_use", F.coalesce(F.bit_get("_bits", _bit(own)) == 1, F.lit(False)))
            .drop("_of", "_word", "_bits"))


def _orphans(t: Catalog, name: str, used: DataFrame | None) -> DataFrame:
    used = used_entries(t, (name,)) if used is None else used
    return with_use(t.table(name), F.lit(name), DICTIONARIES[name], used).where(~F.col("in_use")).drop("in_use")


def orphan_pathnames(t: Catalog, used: DataFrame | None = None) -> DataFrame:
    """Unused path entries; ``used`` may hold the result of :func:`used_entries`."""
    return _orphans(t, "pathnames", used).select("pathname_id", "pathname")


def orphan_filenames(t: Catalog, used: DataFrame | None = None) -> DataFrame:
    """Unused name entries; ``used`` may hold the result of :func:`used_entries`."""
    return _orphans(t, "filenames", used).select("filename_id", "filename")


def truncated_fraction(part: str, whole: str) -> F.Column:
    """part / whole truncated to 6 decimals as decimal(9,6); NULL when whole is 0."""
    micro = F.expr(f"CASE WHEN {whole} > 0 THEN ({part} * 1000000) div {whole} END")
    return (micro.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(9,6)")


def orphan_counts(t: Catalog, used: DataFrame | None = None) -> DataFrame:
    """Per dictionary: entries, unused ones and their share."""
    entries = None
    for name, column in DICTIONARIES.items():
        ids = t.table(name).select(F.lit(name).alias("dictionary"), F.col(column).cast("long").alias("entry"))
        entries = ids if entries is None else entries.union(ids)
    entries = with_use(entries, F.col("dictionary"), "entry", used_entries(t) if used is None else used)
    # One row over all entries, so that an empty dictionary is counted too.
    both = entries.agg(F.array(*[F.struct(
        F.lit(name).alias("dictionary"), F.count_if(F.col("dictionary") == name).alias("rows"),
        F.count_if((F.col("dictionary") == name) & ~F.col("in_use")).alias("orphans")) for name in DICTIONARIES]).alias("counts"))
    return both.select(F.inline("counts")).withColumn("orphan_fraction", truncated_fraction("orphans", "rows"))


def orphan_space(t: Catalog, used: DataFrame | None = None) -> DataFrame:
    """Per dictionary: rows, orphans, and the space used by it that falls to orphans.

    The space is the latest that the server's performance series records; NULL without one.
    """
    latest = t.table("performance_series").orderBy(F.col("date_created").desc()).limit(1)
    space = latest.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("dictionary"), F.col(f"{name}_total_kb").alias("total_kb"),
                 F.col(f"{name}_used_kb").alias("used_kb")) for name in ("pathnames", "filenames")])))
    x = (orphan_counts(t, used).join(space, "dictionary", "left")
         .withColumn("orphan_kb", (F.col("used_kb") * F.col("orphan_fraction")).cast("long")))
    return x.select("dictionary", "rows", "total_kb", "used_kb", (F.col("total_kb") - F.col("used_kb")).alias("unused_kb"),
                    "orphans", "orphan_fraction", "orphan_kb", (F.col("used_kb") - F.col("orphan_kb")).alias("non_orphan_kb"))


def dictionary_orphan_report(t: Catalog) -> dict[str, DataFrame]:
    """All dictionary reports over one stored bitmap of the ids in use."""
    used = stored(used_entries(t), "used-entries")
    return {"orphan_space": orphan_space(t, used), "orphan_pathnames": orphan_pathnames(t, used),
            "orphan_filenames": orphan_filenames(t, used)}


def dictionary_prune(t: Catalog, as_of: dt.datetime, out: str) -> DataFrame:
    """Removes the dictionary entries that nothing refers to once the retention rules are applied.

    First :func:`retention.retention_prune` writes its tables to ``out``. Of each dictionary, the entries that the
    kept rows refer to then go to ``out/<dictionary>/action=KEEP``, all others to ``out/<dictionary>/action=DELETE``, as
    stored. The input stays as it is, and a run into the same ``out`` replaces what a stopped one has left. Returns
    counts per dictionary. Raises if they don't add up or a kept row refers to a removed entry.
    """
    retention.retention_prune(t, as_of, out)
    action = StructField("action", StringType())

    def written(name: str) -> DataFrame:
        return t.spark.read.schema(StructType([*t.table(name).schema, action])).parquet(f"{out}/{name}")

    left, referring = t, (*REFERRING, "antibody_instances_deleted")
    for name in referring:
        left = left.with_table(name, written(name).where("action = 'KEEP'").drop("action"))
    used = stored(used_entries(left, referring=referring), "used-entries")
    counts = []
    for name, column in DICTIONARIES.items():
        entries = t.table(name)
        (with_use(entries, F.lit(name), column, used)
         .withColumn("action", F.when(F.col("in_use"), "KEEP").otherwise("DELETE")).drop("in_use")
         .write.mode("overwrite").partitionBy("action").parquet(f"{out}/{name}"))
        removed = F.col("action") == "DELETE"
        kept_rows, removed_rows, broken = with_use(written(name), F.lit(name), column, used).agg(
            F.count_if(~removed), F.count_if(removed), F.count_if(removed & F.col("in_use"))).first()
        before = entries.count()
        if broken or kept_rows + removed_rows != before:
            raise RuntimeError(f"{name}: {removed_rows} removed and {kept_rows} kept of {before}, {broken} removed in use")
        counts.append((name, before, removed_rows, kept_rows))
    return t.spark.createDataFrame(counts, "dictionary string, rows_before bigint, rows_removed bigint, rows_kept bigint")


def orphan_pathnames_job(spark: SparkSession, source: str) -> DataFrame:
    return orphan_pathnames(Catalog(spark, source))


def orphan_filenames_job(spark: SparkSession, source: str) -> DataFrame:
    return orphan_filenames(Catalog(spark, source))


def orphan_counts_job(spark: SparkSession, source: str) -> DataFrame:
    return orphan_counts(Catalog(spark, source))


def orphan_space_job(spark: SparkSession, source: str) -> DataFrame:
    return orphan_space(Catalog(spark, source))


def dictionary_orphan_scope_job(spark: SparkSession, source: str) -> DataFrame:
    return as_rows(dictionary_orphan_report(Catalog(spark, source)))


def dictionary_prune_job(spark: SparkSession, source: str) -> DataFrame:
    return dictionary_prune(Catalog(spark, source), reporting_time(spark), work_dir(spark, f"dictionary-prune-{uuid.uuid4().hex}"))


# Reference SQL (DuckDB) stating what each report returns.

ORPHAN_PATHNAMES_SQL = r"""
SELECT p.pathname_id, p.pathname FROM pathnames p
WHERE p.pathname_id NOT IN (
  SELECT pathname_id FROM antibodies WHERE pathname_id IS NOT NULL
  UNION SELECT pathname_id FROM antibody_instances WHERE pathname_id IS NOT NULL
  UNION SELECT pathname_id FROM antibody_instance_groups WHERE pathname_id IS NOT NULL
  UNION SELECT pathname_id FROM agent_events WHERE pathname_id IS NOT NULL
  UNION SELECT process_pathname_id FROM agent_events WHERE process_pathname_id IS NOT NULL)
"""

ORPHAN_FILENAMES_SQL = r"""
SELECT f.filename_id, f.filename FROM filenames f
WHERE f.filename_id NOT IN (
  SELECT filename_id FROM antibodies WHERE filename_id IS NOT NULL
  UNION SELECT filename_id FROM antibody_instances WHERE filename_id IS NOT NULL
  UNION SELECT filename_id FROM antibody_instance_groups WHERE filename_id IS NOT NULL
  UNION SELECT filename_id FROM agent_events WHERE filename_id IS NOT NULL
  UNION SELECT process_filename_id FROM agent_events WHERE process_filename_id IS NOT NULL)
"""

ORPHAN_COUNTS_SQL = r"""
WITH c AS (
  SELECT 'pathnames' AS dictionary, (SELECT count(*) FROM pathnames) AS rows,
         (SELECT count(*) FROM (""" + ORPHAN_PATHNAMES_SQL + r""")) AS orphans
  UNION ALL
  SELECT 'filenames', (SELECT count(*) FROM filenames),
         (SELECT count(*) FROM (""" + ORPHAN_FILENAMES_SQL + r"""))
)
SELECT dictionary, rows, orphans,
       CASE WHEN rows > 0 THEN CAST((orphans * 1000000 // rows) / 1000000.0 AS DECIMAL(9, 6)) END
         AS orphan_fraction
FROM c
"""

ORPHAN_SPACE_SQL = r"""
WITH c AS (""" + ORPHAN_COUNTS_SQL + r"""),
p AS (SELECT * FROM performance_series ORDER BY date_created DESC LIMIT 1),
s AS (SELECT 'pathnames' AS dictionary, pathnames_total_kb AS total_kb, pathnames_used_kb AS used_kb FROM p
      UNION ALL SELECT 'filenames', filenames_total_kb, filenames_used_kb FROM p),
k AS (SELECT *, CAST(trunc(used_kb * orphan_fraction) AS BIGINT) AS orphan_kb FROM c LEFT JOIN s USING (dictionary))
SELECT dictionary, rows, total_kb, used_kb, total_kb - used_kb AS unused_kb, orphans, orphan_fraction, orphan_kb,
       used_kb - orphan_kb AS non_orphan_kb
FROM k
"""
