"""Server settings: the name/value rows of ``shepherd_configs`` as typed values.

Values are text, possibly padded with spaces. Integer settings are trimmed and
cast (NULL when missing, NULL or not an integer); names match exactly. The
settings table is a fixed-size catalogue, so reports read it once as one row
and use the values as literals (which lets time cutoffs reach the scans).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Integer settings: (setting name, column name).
INTEGER_SETTINGS = [
    ("PurgeFileInstancePeriod", "purge_file_instance_period"),
    ("PurgeEventLogPeriod", "purge_event_log_period"),
    ("PurgeFileInstanceGroupPeriod", "purge_file_instance_group_period"),
    ("PurgeAntibodiesPeriodDays", "purge_antibodies_period_days"),
    ("PurgeEventThreshold", "purge_event_threshold"),
    ("PurgeEventTarget", "purge_event_target"),
    ("ConfigurationTrackingDeleteRetentionHours", "tracking_delete_retention_hours"),
    ("ConfigurationTrackingDisabledDeleteRetentionHours", "tracking_disabled_delete_retention_hours"),
]
TEXT_SETTINGS = [("DBSchemaVersion", "db_schema_version")]
VERSION_SETTINGS = ("DBSchemaVersion", "ServerVersion")


def settings_frame(t) -> DataFrame:
    """Exactly one row with one typed column per known setting."""
    c = t.configs
    cols = []
    for name, out in INTEGER_SETTINGS:
        cols.append(F.max(F.when(F.col("name") == name, F.col("value"))).alias("_" + out))
    for name, out in TEXT_SETTINGS:
        cols.append(F.max(F.when(F.col("name") == name, F.col("value"))).alias(out))
    row = c.agg(*cols)
    return row.select(*[F.expr(f"try_cast(trim(_{out}) as bigint)").alias(out)
                        for _, out in INTEGER_SETTINGS],
                      *[F.col(out) for _, out in TEXT_SETTINGS])


def read_settings(t) -> dict:
    """The settings row as a dict (a one-row action on a fixed-size table, once per catalog)."""
    from fleetlens.operators.dimensions import cached

    return dict(cached(t, "shepherd_configs", "settings", lambda: settings_frame(t).first().asDict()))


def source_versions(t) -> DataFrame:
    return t.configs.filter(F.col("name").isin(*VERSION_SETTINGS)).select("name", "value")
