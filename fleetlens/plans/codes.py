"""Display labels for the server's numeric codes.

The server shows three codes as text: file flags, an instance's local state, and
a host's policy status (sync flags, debug flags, policy). The wording comes from
the ``code_labels`` table; a code without a label there has none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.labels import file_flags_code, local_state_code, policy_status_code
from fleetlens.sources.catalog import Catalog


def decode_code_labels(t: Catalog) -> DataFrame:
    """Every code in use with its label and the number of rows carrying it."""
    counts = None
    for kind, table, code in (("file_flags", t.files, file_flags_code()), ("local_state", t.instances, local_state_code()),
                              ("policy_status", t.hosts, policy_status_code())):
        one = table.groupBy(F.lit(kind).alias("kind"), code.alias("code")).agg(F.count(F.lit(1)).alias("rows"))
        counts = one if counts is None else counts.unionByName(one)
    return counts.join(t.table("code_labels"), ["kind", "code"], "left").select("kind", "code", "label", "rows")


def decode_code_labels_job(spark: SparkSession, source: str) -> DataFrame:
    return decode_code_labels(Catalog(spark, source))


# Reference SQL (DuckDB) for the code dictionary report.
DECODE_CODE_LABELS_SQL = r"""
WITH c AS (
  SELECT 'file_flags' AS kind, CAST(flags | gen_flags AS VARCHAR) AS code FROM antibodies
  UNION ALL SELECT 'local_state', CAST(local_state AS VARCHAR) FROM antibody_instances
  UNION ALL SELECT 'policy_status', CAST(synch_flags AS VARCHAR) || ':' || CAST(debug_flags AS VARCHAR) || ':'
                                    || CAST(host_group_id AS VARCHAR) FROM hostmain
)
SELECT c.kind, c.code, l.label, count(*) AS rows
FROM c LEFT JOIN code_labels l ON l.kind = c.kind AND l.code = c.code GROUP BY ALL
"""
