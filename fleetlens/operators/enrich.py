"""Event enrichment: the lookups every event report shares.

Each function takes an event DataFrame and returns it with added columns,
keeping every input row (left joins). The path and name dictionaries and the
file catalog grow with the fleet; each task holds its part of them in a hash
table, so that no task holds the events of a frequent key. Hosts and file
instances are joined without hints: AQE picks broadcast or sort-merge from
runtime sizes and splits skewed keys (a build server sends a tenth of all
events). The fixed-size rule catalogue is broadcast, behind a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.labels import PROGRAM_NAME_BIT, file_flags_code, local_state_code
from fleetlens.functions.text import bit_set, full_path, host_separator, strip_controls
from fleetlens.operators.dimensions import checked_broadcast, hashed, lookup, subtype_dimension

EXECUTED_BIT = 16384


def with_subtype_text(ev: DataFrame, t, locale: int = 1033) -> DataFrame:
    """Adds ``subtype_text``: the subtype's text in ``locale`` (NULL if none)."""
    return lookup(ev, subtype_dimension(t, locale), "subtype", "left")


def events_with_subtypes(ev: DataFrame, t, predicate: Column, locale: int = 1033,
                         extra: dict[str, Column] | None = None) -> DataFrame:
    """Events whose subtype text satisfies ``predicate`` (on ``subtype_text``).

    ``extra`` derives more columns from the subtype text on the small
    dimension, so per-subtype classification costs nothing per event.
    """
    dim = subtype_dimension(t, locale).filter(predicate)
    for name, c in (extra or {}).items():
        dim = dim.withColumn(name, c)
    return lookup(ev, dim, "subtype", "inner")


def with_host(ev: DataFrame, t) -> DataFrame:
    """Adds computer, host_group_id, platform_id and policy; deleted hosts are kept."""
    hosts = t.hosts.select("host_id", F.col("hostname").alias("computer"),
                           "host_group_id", "platform_id")
    policies = t.host_groups.select("host_group_id", F.col("name").alias("policy"))
    hosts = hosts.join(policies, "host_group_id", "left")
    return ev.join(hosts, "host_id", "left")


def with_paths(ev: DataFrame, t, separator: Column | None = None,
               prefix: str = "", process: bool = True, file: bool = True) -> DataFrame:
    """Adds file and process folders, names and full paths.

    ``separator`` defaults to the host platform's separator (the event must
    carry ``platform_id``, see :func:`with_host`).
    """
    sep = separator if separator is not None else host_separator("platform_id")
    out = ev
    pairs = []
    if file:
        pairs.append(("file", "pathname_id", "filename_id"))
    if process:
        pairs.append(("process", "process_pathname_id", "process_filename_id"))
    for role, path_id, name_id in pairs:
        folder = t.pathnames.select(F.col("pathname_id").alias(path_id),
                                    F.col("pathname").alias(f"{prefix}{role}_folder"))
        name = t.filenames.select(F.col("filename_id").alias(name_id),
                                  F.col("filename").alias(f"{prefix}{role}_name"))
        out = (out.join(hashed(t, "pathnames", folder), path_id, "left")
               .join(hashed(t, "filenames", name), name_id, "left"))
    # Full paths come last: the joins need not carry them.
    for role, _, _ in pairs:
        out = out.withColumn(f"{prefix}{role}_full",
                             full_path(f"{prefix}{role}_folder", f"{prefix}{role}_name", sep))
    return out


def publisher_state(publisher_id: Column, state: Column) -> Column:
    """'' for no publisher (id 0), else its state, 'Unapproved' when unknown."""
    return F.when(publisher_id == 0, F.lit("")).otherwise(F.coalesce(state, F.lit("Unapproved")))


def file_dimension(t) -> DataFrame:
    """The file catalogue as display columns, keyed by antibody_id."""
    a = t.files
    return a.select(
        "antibody_id",
        F.col("hash").alias("file_hash"),
        F.col("usage_counter").alias("prevalence"),
        F.col("simple_state").alias("file_state"),
        F.col("state_source").alias("state_reason"),
        F.col("first_execution_date").alias("first_execution"),
        F.coalesce("trust_value", F.lit(-1)).alias("file_trust"),
        F.col("flags").alias("file_flags"),
        F.col("gen_flags").alias("file_gen_flags"),
        F.col("publisher_name").alias("publisher"),
        F.col("publisher_id").alias("publisher_id"),
        F.col("publisher_state").alias("publisher_state_raw"),
        F.col("trusted_publisher_state").alias("publisher_trust_raw"),
        "company",
        F.col("product_name").alias("product"),
    )


def with_file(ev: DataFrame, t) -> DataFrame:
    """Adds the event file's hash, prevalence, state, trust, publisher and product."""
    out = ev.join(hashed(t, "antibodies", file_dimension(t)), "antibody_id", "left")
    return (out
            .withColumn("file_trust", F.coalesce("file_trust", F.lit(-1)))
            .withColumn("publisher_state", publisher_state(F.col("publisher_id"),
                                                           F.col("publisher_state_raw")))
            .withColumn("publisher_trust", F.coalesce("publisher_trust_raw", F.lit("")))
            .withColumn("program_name", F.when(bit_set("file_gen_flags", PROGRAM_NAME_BIT),
                                               F.col("product")))
            .drop("publisher_trust_raw"))


def executed_label(local_flags: Column) -> Column:
    """'' for NULL or 0 flags, else Yes/No by the executed bit."""
    return (F.when(local_flags.isNull() | (local_flags == 0), F.lit(""))
            .when(bit_set(local_flags, EXECUTED_BIT), F.lit("Yes")).otherwise(F.lit("No")))


def with_instance(ev: DataFrame, t) -> DataFrame:
    """Joins every matching file instance on (file, host, name, path).

    Repeated instances repeat the event; an event with no instance stays once.
    Adds executed, local_state and deleted.
    """
    inst = t.instances.select("antibody_id", "host_id", "filename_id", "pathname_id",
                              F.col("local_state"), F.col("local_flags").alias("instance_flags"))
    out = ev.join(inst, ["antibody_id", "host_id", "filename_id", "pathname_id"], "left")
    return (out.withColumn("executed", executed_label(F.col("instance_flags")))
            .withColumn("deleted", F.col("local_state").isNull() | (F.col("local_state") == 0)))


LINEAGE_FIELDS = ("hash", "publisher_name", "publisher_id", "publisher_state", "company",
                  "product_name", "trust_value", "flags")


def with_lineage(ev: DataFrame, t) -> DataFrame:
    """Adds root_* columns from the process file when it has a hash, else the root file.

    The choice is made once for all columns, never per column.
    """
    def role(key: str, tag: str) -> DataFrame:
        cols = [F.col(c) for c in LINEAGE_FIELDS]
        return hashed(t, "antibodies", t.files.select(F.col("antibody_id").alias(key),
                                                      F.struct(*cols).alias(tag)))

    out = (ev.join(role("process_antibody_id", "_proc"), "process_antibody_id", "left")
             .join(role("root_antibody_id", "_root"), "root_antibody_id", "left"))
    has_hash = F.col("_proc").isNotNull() & F.col("_proc.hash").isNotNull() & (F.col("_proc.hash") != "")
    src = F.when(has_hash, F.col("_proc")).otherwise(F.col("_root"))
    out = out.withColumn("_src", src)
    return (out
            .withColumn("root_hash", F.col("_src.hash"))
            .withColumn("root_publisher", F.col("_src.publisher_name"))
            .withColumn("root_publisher_state",
                        publisher_state(F.col("_src.publisher_id"), F.col("_src.publisher_state")))
            .withColumn("root_company", F.col("_src.company"))
            .withColumn("root_product", F.col("_src.product_name"))
            .withColumn("root_trust", F.coalesce(F.col("_src.trust_value"), F.lit(-1)))
            .withColumn("root_flags", F.col("_src.flags"))
            .drop("_proc", "_root", "_src"))


def rule_names(t) -> DataFrame:
    """(rule_id, rule_name, own_rule_name): the master's name when it exists."""
    r = t.rules.select("rule_id", "master_rule_id", F.col("name").alias("own_rule_name"))
    m = t.rules.select(F.col("rule_id").alias("master_rule_id"), F.col("name").alias("master_name"))
    named = r.join(m, "master_rule_id", "left")
    return named.select("rule_id", F.coalesce("master_name", "own_rule_name").alias("rule_name"),
                        "own_rule_name")


def with_rule_name(ev: DataFrame, t) -> DataFrame:
    """Adds rule_name and own_rule_name for events with NULL rule_type."""
    names = checked_broadcast(rule_names(t)).withColumnRenamed("rule_id", "_rid")
    cond = (ev["rule_id"] == names["_rid"]) & ev["rule_type"].isNull()
    return ev.join(names, cond, "left").drop("_rid")


def clean_path(c: str) -> Column:
    return strip_controls(c)


EVENT_BLOCK = ["process_short", "process_full", "file_path", "file_name_short", "file_name_full",
               "file_prevalence", "file_state", "file_state_reason", "file_first_execution", "executed",
               "local_state", "file_trust", "file_flags", "publisher", "publisher_state", "publisher_trust",
               "company", "product", "program_name", "file_hash", "root_hash", "root_publisher",
               "root_publisher_state", "root_publisher_trust", "root_company", "root_product", "root_trust",
               "root_file_flags"]


def with_code_label(df: DataFrame, t, kind: str, code: Column, out: str) -> DataFrame:
    """Adds ``out``: the label of ``code`` among the server's codes of ``kind``, NULL if it has none."""
    labels = t.table("code_labels").filter(F.col("kind") == kind).select(F.col("code").alias("_code"), F.col("label").alias(out))
    return df.withColumn("_code", code).join(labels, "_code", "left").drop("_code")


def with_event_block(ev: DataFrame, t, clean: bool = True, text_to_spaces: bool = False) -> DataFrame:
    """Adds the shared 28-column file/process/lineage block of the detailed event reports.

    Paths use a backslash; ``clean`` removes tab, CR and LF from them, and
    ``text_to_spaces`` turns those characters into spaces in publisher,
    company and product. ``local_state`` and ``file_flags`` are shown by their
    labels. The event must carry host_id
    (instances are looked up per host); repeated instances repeat the event.
    """
    x = with_instance(ev, t)
    x = with_paths(x, t, separator=F.lit("\\"))
    x = with_file(x, t)
    x = with_lineage(x, t)
    root_trusted = hashed(t, "antibodies", t.files.select(
        F.col("antibody_id").alias("_lineage_id"), F.coalesce("trusted_publisher_state", F.lit("")).alias("_root_pt")))
    has_proc_hash = F.col("_proc_hash").isNotNull() & (F.col("_proc_hash") != "")
    proc_hash = hashed(t, "antibodies", t.files.select(F.col("antibody_id").alias("process_antibody_id"),
                                                       F.col("hash").alias("_proc_hash")))
    x = x.join(proc_hash, "process_antibody_id", "left")
    x = x.withColumn("_lineage_id", F.when(has_proc_hash, F.col("process_antibody_id"))
                     .otherwise(F.col("root_antibody_id")))
    x = x.join(root_trusted, "_lineage_id", "left")
    tidy = strip_controls if clean else (lambda c: F.col(c) if isinstance(c, str) else c)
    text = (lambda c: F.translate(F.col(c), "\t\r\n", "   ")) if text_to_spaces else F.col
    x = with_code_label(x, t, "local_state", local_state_code(), "_state_label")
    x = with_code_label(x, t, "file_flags", file_flags_code("file_flags", "file_gen_flags"), "_flag_label")
    x = x.drop("local_state", "file_flags").withColumnsRenamed({"_state_label": "local_state", "_flag_label": "file_flags"})
    return x.select(
        "*",
        F.col("process_name").alias("process_short"),
        tidy("process_full").alias("process_full_"),
        tidy("file_folder").alias("file_path"),
        F.col("file_name").alias("file_name_short"),
        tidy("file_full").alias("file_name_full"),
        F.col("prevalence").alias("file_prevalence"),
        F.col("state_reason").alias("file_state_reason"),
        F.col("first_execution").alias("file_first_execution"),
        F.col("root_flags").alias("root_file_flags"),
        F.coalesce("_root_pt", F.lit("")).alias("root_publisher_trust"),
        text("publisher").alias("publisher_"), text("company").alias("company_"),
        text("product").alias("product_"),
    ).drop("process_full", "publisher", "company", "product", "_proc_hash", "_lineage_id", "_root_pt") \
        .withColumnRenamed("process_full_", "process_full").withColumnRenamed("publisher_", "publisher") \
        .withColumnRenamed("company_", "company").withColumnRenamed("product_", "product")
