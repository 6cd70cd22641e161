"""Table catalog: names the server's tables and reads them with their schemas.

A catalog is rooted at a folder holding one Parquet dataset per table
(``<root>/<table>.parquet``, a file or a partitioned folder). Reads are lazy, so
column pruning and filter pushdown reach the scan of whatever a report uses.

A catalog can also read the server's database directly over JDBC
(:meth:`Catalog.jdbc`): each table is read in parallel ranges of a numeric
column and conformed to its declared schema.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.schemas import SCHEMAS


def conform(df: DataFrame, schema) -> DataFrame:
    """Selects the declared columns (matched case-insensitively) cast to their types."""
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        cols.append((F.col(f"`{src}`") if src else F.lit(None)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


@dataclass
class Catalog:
    spark: SparkSession
    root: str
    fmt: str = "parquet"
    overrides: dict[str, DataFrame] = field(default_factory=dict)
    # Small lookups already read for this catalog (settings, subtype texts).
    memo: dict = field(default_factory=dict)
    # JDBC connection options and per-table read options (partitionColumn, bounds, partitions).
    jdbc_options: dict | None = None
    jdbc_tables: dict[str, dict] = field(default_factory=dict)

    @classmethod
    def jdbc(cls, spark: SparkSession, url: str, options: dict | None = None,
             tables: dict[str, dict] | None = None) -> "Catalog":
        """A catalog over a database; ``tables`` gives per-table partitioned-read options."""
        return cls(spark, url, fmt="jdbc", jdbc_options={"url": url, **(options or {})},
                   jdbc_tables=tables or {})

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.{self.fmt}"

    def table(self, name: str) -> DataFrame:
        """Reads ``name`` with its declared schema, or returns an override."""
        if name in self.overrides:
            return self.overrides[name]
        if self.fmt == "jdbc":
            raw = (self.spark.read.format("jdbc").options(**(self.jdbc_options or {}))
                   .option("dbtable", name).options(**self.jdbc_tables.get(name, {})).load())
            return conform(raw, SCHEMAS[name]) if name in SCHEMAS else raw
        reader = self.spark.read.format(self.fmt)
        if name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        return reader.load(self.path(name))

    def with_table(self, name: str, df: DataFrame) -> "Catalog":
        """A catalog that serves ``df`` for ``name`` (e.g. a cleaned event table)."""
        memo = {k: v for k, v in self.memo.items() if k[0] != name}
        return Catalog(self.spark, self.root, self.fmt, {**self.overrides, name: df}, memo,
                       self.jdbc_options, self.jdbc_tables)

    # Short names for the tables most reports touch.
    @property
    def events(self) -> DataFrame:
        return self.table("agent_events")

    @property
    def instances(self) -> DataFrame:
        return self.table("antibody_instances")

    @property
    def groups(self) -> DataFrame:
        return self.table("antibody_instance_groups")

    @property
    def files(self) -> DataFrame:
        return self.table("antibodies")

    @property
    def pathnames(self) -> DataFrame:
        return self.table("pathnames")

    @property
    def filenames(self) -> DataFrame:
        return self.table("filenames")

    @property
    def hosts(self) -> DataFrame:
        return self.table("hostmain")

    @property
    def host_groups(self) -> DataFrame:
        return self.table("host_groups")

    @property
    def rules(self) -> DataFrame:
        return self.table("custom_rules")

    @property
    def subtypes(self) -> DataFrame:
        return self.table("event_subtypes")

    @property
    def configs(self) -> DataFrame:
        return self.table("shepherd_configs")

    @property
    def tasks(self) -> DataFrame:
        return self.table("task_executions")
