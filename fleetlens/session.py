"""Spark session defaults for running the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "fleetlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints and job outputs."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for job outputs under the shared checkpoint folder.

    The cluster names that folder in ``spark.checkpoint.dir``. Only a local
    session without one gets a fresh local folder as its checkpoint folder; a
    cluster session without one is an error, since executors cannot share a
    machine-local folder.
    """
    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.sparkContext.setCheckpointDir(base)
        spark.conf.set("spark.checkpoint.dir", base)
    return f"{base.rstrip('/')}/fleetlens/{name}"


#: The most bytes of rows that a Python step gets at once.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_small_batches(df: DataFrame) -> DataFrame:
    """``df``, in a session that hands its rows to Python steps about 4 MB at a time.

    A batch otherwise ends after 10,000 rows, whatever their size. Executor and Python worker both hold it,
    so a few tasks with long texts would fill the memory. A bound that the session already names stays.
    """
    if df.sparkSession.conf.get(BATCH_BYTES, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES, str(4 << 20))
    return df
