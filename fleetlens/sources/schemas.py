"""Declared schemas of the allowlisting server's tables.

Every table is read with an explicit schema so that a file with a drifted or
partial schema fails loudly (or is conformed) instead of being inferred.
Timestamps are server local time without a zone, hence ``TimestampNTZType``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

L = LongType()
S = StringType()
TS = TimestampNTZType()
D = DoubleType()


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


AGENT_EVENTS = _schema(
    ("event_id", L), ("time", TS), ("date_created", TS), ("host_id", L),
    ("subtype", L), ("rule_id", L), ("rule_type", L), ("username", S),
    ("antibody_id", L), ("root_antibody_id", L), ("process_antibody_id", L),
    ("filename_id", L), ("pathname_id", L), ("process_filename_id", L),
    ("process_pathname_id", L), ("param1", S), ("param2", S), ("param3", S),
)

ANTIBODY_INSTANCES = _schema(
    ("host_id", L), ("antibody_id", L), ("filename_id", L), ("pathname_id", L),
    ("antibody_instance_group_id", L), ("local_state", L), ("local_flags", L),
    ("date_created", TS),
)

ANTIBODY_INSTANCE_GROUPS = _schema(
    ("antibody_instance_group_id", L), ("host_id", L), ("antibody_id", L),
    ("type", L), ("date_created", TS), ("date_zero_file_count", TS),
    ("pathname_id", L), ("filename_id", L),
)

ANTIBODIES = _schema(
    ("antibody_id", L), ("hash", S), ("publisher_id", L), ("publisher_name", S),
    ("publisher_state", S), ("trusted_publisher_state", S), ("company", S),
    ("product_name", S), ("flags", L), ("gen_flags", L),
    ("first_execution_date", TS), ("creation_date", TS),
    ("date_zero_file_count", TS), ("pathname_id", L), ("filename_id", L),
    ("simple_state", S), ("state_source", S), ("trust_value", L),
    ("threat", L), ("pc_trust", D), ("usage_counter", L),
    ("file_rule_created", TS),
)

PATHNAMES = _schema(("pathname_id", L), ("pathname", S))
FILENAMES = _schema(("filename_id", L), ("filename", S))

HOSTMAIN = _schema(
    ("host_id", L), ("hostname", S), ("host_group_id", L), ("platform_id", L),
    ("deleted", L), ("delete_date", TS), ("upgrade_state", L),
    ("uninstall_date", TS), ("refresh_flags", L), ("version_major", L),
    ("version_minor", L), ("version_point", L), ("version_build", L),
    ("version_debug", L), ("connected", L), ("last_poll_date", TS),
    ("synch_flags", L), ("debug_flags", L), ("ab_cache_size", L),
    ("ab_queue_size", L), ("event_queue_size", L), ("defcon_id", L),
    ("ab_queue_diff", L), ("ab_operations_diff", L), ("events_diff", L),
)

HOST_GROUPS = _schema(("host_group_id", L), ("name", S), ("date_tracking_disabled", TS))

CUSTOM_RULES = _schema(
    ("rule_id", L), ("master_rule_id", L), ("name", S), ("description", S),
    ("rule_type", L), ("type_id", L), ("enabled", L), ("deleted", L),
    ("hidden", L), ("platform_id", L), ("state_group_name", S), ("pattern", S),
    ("procname", S), ("user_names", S), ("op_type", L), ("exec_op_type", L),
    ("exec_action", S), ("write_action", S), ("priority_bucket", L),
    ("group_priority", L), ("priority", L), ("date_modified", TS),
)

EVENT_SUBTYPES = _schema(("event_subtype_id", L), ("locale_id", L), ("loc_text", S))

SHEPHERD_CONFIGS = _schema(("name", S), ("value", S))

TASK_EXECUTIONS = _schema(
    ("task_id", L), ("task", S), ("execution_time", TS), ("output_size", L),
    ("duration_ms", L),
)

ANTIBODY_INSTANCES_DELETED = _schema(
    ("host_id", L), ("antibody_id", L), ("pathname_id", L), ("filename_id", L), ("date_deleted", TS),
)

EVENT_DEPENDENTS = _schema(("event_id", L), ("table_name", S))

PERFORMANCE_SERIES = _schema(
    ("date_created", TS), ("file_rate_m", D), ("projected_file_rate_m", D), ("backlog_rate_m", D),
    ("projected_backlog_rate_m", D), ("ab_backlog_m", D), ("ab_rows_m", D), ("sql_latency_ms", D),
    ("pathnames_total_kb", L), ("pathnames_used_kb", L), ("filenames_total_kb", L), ("filenames_used_kb", L),
)

CODE_LABELS = _schema(("kind", S), ("code", S), ("label", S))

SCHEMAS: dict[str, StructType] = {
    "agent_events": AGENT_EVENTS,
    "antibody_instances": ANTIBODY_INSTANCES,
    "antibody_instance_groups": ANTIBODY_INSTANCE_GROUPS,
    "antibodies": ANTIBODIES,
    "pathnames": PATHNAMES,
    "filenames": FILENAMES,
    "hostmain": HOSTMAIN,
    "host_groups": HOST_GROUPS,
    "custom_rules": CUSTOM_RULES,
    "event_subtypes": EVENT_SUBTYPES,
    "shepherd_configs": SHEPHERD_CONFIGS,
    "task_executions": TASK_EXECUTIONS,
    "antibody_instances_deleted": ANTIBODY_INSTANCES_DELETED,
    "event_dependents": EVENT_DEPENDENTS,
    "performance_series": PERFORMANCE_SERIES,
    "code_labels": CODE_LABELS,
}

EVENT_COLUMNS = [f.name for f in AGENT_EVENTS.fields]
