"""The reporting clock.

Reports are computed "as of" an explicit instant, never the wall clock, so a
rerun gives the same answer. Jobs take it from the session setting
``spark.fleetlens.asOf`` (``yyyy-MM-dd HH:mm:ss``), or use the fixed default. Event times
never set it, since one agent with a clock in the future would shift every report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

AS_OF_KEY = "spark.fleetlens.asOf"
DEFAULT_AS_OF = dt.datetime(2024, 1, 31)


def reporting_time(spark: SparkSession) -> dt.datetime:
    value = spark.conf.get(AS_OF_KEY, None)
    return dt.datetime.fromisoformat(value) if value else DEFAULT_AS_OF


def ts(value: dt.datetime | None):
    """A zone-free timestamp_ntz literal; NULL for None, so that comparisons with it select nothing."""
    return F.lit(None if value is None else value.isoformat(sep=" ")).cast("timestamp_ntz")


AS_OF_SQL = f"TIMESTAMP '{DEFAULT_AS_OF}'"


def with_clock(sql: str) -> str:
    """Reference SQL with its ``{as_of}`` placeholder bound to the default reporting time."""
    return sql.replace("{as_of}", AS_OF_SQL)
