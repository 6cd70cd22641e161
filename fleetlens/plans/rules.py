"""Custom rule reports: the active rule set, precedence, users and patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.patterns import expand_macros, like_to_display, wildcards_to_like
from fleetlens.operators import rules as R
from fleetlens.sources.catalog import Catalog


def active_custom_rules(t: Catalog) -> DataFrame:
    return R.active_rules(t.rules).select(
        "rule_id", "child_rule_id", "name", "pattern", "procname", "user_names", "policy",
        "exec_action", "write_action").distinct()


def custom_rule_rank(t: Catalog) -> DataFrame:
    return R.rule_rank(R.active_rules(t.rules)).select("rule_id", "child_rule_id", "rank").distinct()


def rule_wildcard_patterns(t: Catalog) -> DataFrame:
    r = t.rules
    match = wildcards_to_like("pattern")
    return r.select("rule_id", match.alias("match_pattern"),
                    wildcards_to_like("procname").alias("match_process"),
                    wildcards_to_like("user_names").alias("match_users"),
                    like_to_display(match).alias("display_pattern"))


def custom_rule_users(t: Catalog) -> DataFrame:
    return R.rule_users(R.active_rules(t.rules)).select(
        "rule_id", "child_rule_id", "position", "user", "process")


def rule_path_macros(t: Catalog) -> DataFrame:
    rows = []
    for field in ("pattern", "procname"):
        x = t.rules.select("rule_id", F.lit(field).alias("field"),
                           wildcards_to_like(field).alias("_like"))
        rows.append(expand_macros(x, "_like", "current", "legacy").drop("_like"))
    return rows[0].unionByName(rows[1])


def compiled_custom_rules(t: Catalog) -> DataFrame:
    """Every match alternative of the active rules, in precedence order."""
    c = R.compile_rules(t.rules)
    return c.select(
        "rule_id", "child_rule_id", "name", F.lit("Enabled").alias("status"),
        F.lit("Windows").alias("platform"), "exec_action", "write_action", "form",
        "path_pattern", "process_pattern", "user", "user_pattern", "policy", "last_modified",
        "description", "rank", "position", "path_regex", "process_regex", "user_regex",
    ).orderBy(*R.PRECEDENCE)


def active_custom_rules_job(spark: SparkSession, source: str) -> DataFrame:
    return active_custom_rules(Catalog(spark, source))


def custom_rule_rank_job(spark: SparkSession, source: str) -> DataFrame:
    return custom_rule_rank(Catalog(spark, source))


def rule_wildcard_patterns_job(spark: SparkSession, source: str) -> DataFrame:
    return rule_wildcard_patterns(Catalog(spark, source))


def custom_rule_users_job(spark: SparkSession, source: str) -> DataFrame:
    return custom_rule_users(Catalog(spark, source))


def rule_path_macros_job(spark: SparkSession, source: str) -> DataFrame:
    return rule_path_macros(Catalog(spark, source))


def compiled_custom_rules_job(spark: SparkSession, source: str) -> DataFrame:
    return compiled_custom_rules(Catalog(spark, source))


# Reference SQL (DuckDB) stating what each report returns.

ACTIVE_CUSTOM_RULES_SQL = r"""
SELECT DISTINCT m.rule_id, c.rule_id AS child_rule_id, m.name, coalesce(c.pattern, m.pattern) AS pattern,
       coalesce(c.procname, m.procname) AS procname, c.user_names,
       coalesce(m.state_group_name, 'All Policies') AS policy, c.exec_action, c.write_action
FROM custom_rules m JOIN custom_rules c ON c.master_rule_id = m.rule_id
WHERE m.enabled = 1 AND m.hidden = 0 AND m.deleted = 0 AND m.rule_type = 17 AND m.platform_id = 1
  AND (c.exec_action IN ('Allow', 'Allow and Promote')
       OR c.write_action IN ('Approve', 'Approve as Installer', 'Ignore'))
"""

CUSTOM_RULE_RANK_SQL = r"""
SELECT DISTINCT m.rule_id, c.rule_id AS child_rule_id,
  -(CAST(coalesce(m.priority_bucket, c.priority_bucket) AS BIGINT) * 100000000
    + CASE WHEN c.master_rule_id IN (0, -1) THEN coalesce(c.group_priority, 0)
           ELSE coalesce(m.group_priority, 0) END * 100000
    + CASE WHEN c.master_rule_id IN (0, -1) THEN 0 ELSE coalesce(m.priority, 0) END
    + coalesce(c.priority, 0)) AS rank
FROM custom_rules m JOIN custom_rules c ON c.master_rule_id = m.rule_id
WHERE m.enabled = 1 AND m.hidden = 0 AND m.deleted = 0 AND m.rule_type = 17 AND m.platform_id = 1
  AND (c.exec_action IN ('Allow', 'Allow and Promote')
       OR c.write_action IN ('Approve', 'Approve as Installer', 'Ignore'))
"""

RULE_WILDCARD_PATTERNS_SQL = r"""
SELECT rule_id, translate(pattern, '*?', '%_') AS match_pattern, translate(procname, '*?', '%_') AS match_process,
       translate(user_names, '*?', '%_') AS match_users,
       translate(translate(pattern, '*?', '%_'), '%_', '*?') AS display_pattern
FROM custom_rules
"""


def _macro_case(which: int) -> str:
    """SQL CASE mapping a lower-cased folder macro to its current (1) or legacy (2) form."""
    from fleetlens.functions.patterns import FOLDER_MACROS
    arms = " ".join(f"WHEN '{m.lower()}' THEN '{forms[which - 1]}'"
                    for m, *forms in FOLDER_MACROS if forms[which - 1] is not None)
    return f"CASE m {arms} END"


RULE_PATH_MACROS_SQL = r"""
WITH f AS (
  SELECT rule_id, 'pattern' AS field, translate(pattern, '*?', '%_') AS x FROM custom_rules
  UNION ALL
  SELECT rule_id, 'procname', translate(procname, '*?', '%_') FROM custom_rules
),
a AS (SELECT rule_id, field, CASE WHEN ends_with(x, '\') THEN x || '%' ELSE x END AS a FROM f),
b AS (SELECT *, starts_with(a, '\\') AS unc, CASE WHEN starts_with(a, '\') THEN '%' || a ELSE a END AS b FROM a),
m AS (SELECT *, regexp_extract(lower(b), '^(<windows>|<system>|<systemx86>|<programfiles>|<programfilesx86>|'
                                        || '<profile>|<internetcache>|<commonappdata>|<localappdata>|<appdata>)', 1)
               AS m FROM b),
c AS (
  SELECT *,
    CASE WHEN unc THEN a WHEN m = '' THEN replace(b, '\\', '\')
         ELSE replace((""" + _macro_case(1) + r""") || substr(b, length(m) + 1), '\\', '\') END AS c0,
    CASE WHEN unc OR m = '' THEN NULL
         ELSE replace((""" + _macro_case(2) + r""") || substr(b, length(m) + 1), '\\', '\') END AS l0
  FROM m
)
SELECT rule_id, field,
       replace(CASE WHEN NOT contains(c0, '\') THEN '%' || c0 ELSE c0 END, '%%', '%') AS current,
       coalesce(l0, replace(CASE WHEN NOT contains(c0, '\') THEN '%' || c0 ELSE c0 END, '%%', '%')) AS legacy
FROM c
"""

CUSTOM_RULE_USERS_SQL = r"""
WITH a AS (""" + ACTIVE_CUSTOM_RULES_SQL + r"""),
l AS (
  SELECT rule_id, child_rule_id, procname,
         CASE WHEN user_names IS NULL THEN [NULL::VARCHAR]
              ELSE list_filter(string_split(user_names, '|'), lambda u: u <> '') END AS users
  FROM a
),
u AS (
  SELECT rule_id, child_rule_id, procname, unnest(users) AS u, unnest(generate_series(1, len(users))) AS p
  FROM l WHERE len(users) > 0
)
SELECT rule_id, child_rule_id, CAST(p AS INTEGER) AS position,
       CASE WHEN procname = '=' AND p = 1 THEN 'NT AUTHORITY\SYSTEM' ELSE u END AS "user",
       CASE WHEN procname = '=' THEN '%' ELSE procname END AS process
FROM u
"""
