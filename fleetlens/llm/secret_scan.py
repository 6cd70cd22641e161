"""Secrets in every version of every document, each distinct text scanned once per rule set.

Texts are addressed by their SHA-256. A ledger, a Parquet table of (blob, rules, spans), says which
blobs were scanned by which version of the rules. A scan reads only blobs that are not in the ledger
under the current version, adds their findings, and joins findings back to all rows with that text.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import work_dir

#: Kind, pattern, and the group and length that a match must reach. Lengths are tested on
#: finished matches: a match that fails still covers its characters.
RULES = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
RULES_VERSION = "2024-01"

SPANS = "array<struct<kind: string, start: int, end: int>>"
LEDGER = f"blob string, rules string, spans {SPANS}"


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the secrets in ``text``, by start and then in the order of the rules."""
    found = [(m.start(), place, kind, m.end()) for place, (kind, (pattern, group, least)) in enumerate(RULES.items())
             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"blob": batch["blob"], "rules": RULES_VERSION, "spans": [
            [{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(text)] for text in batch["text"]]})


def scan_versions(versions: DataFrame, ledger: str, text_col: str = "text") -> DataFrame:
    """Every row of ``versions`` as ``version``, with ``blob`` and ``spans``; the text itself is left out.

    ``ledger`` is the folder of the ledger, which is made if missing. Scans that share a ledger should run one after another; were one
    broken off, its blobs are scanned again. A null text counts as empty. Other columns stay as they are.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(ledger)
    text = F.coalesce(F.col(text_col), F.lit(""))
    blob = F.sha2(text, 256)
    known = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rules") == RULES_VERSION)
    (versions.select(blob.alias("blob"), text.alias("text")).dropDuplicates(["blob"])
     .join(known.select("blob"), "blob", "left_anti")
     .mapInPandas(_scan, LEDGER).write.mode("append").parquet(ledger))
    findings = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rules") == RULES_VERSION).select("blob", "spans")
    rest = [F.col(f"`{c}`") for c in versions.columns if c != text_col]
    return versions.select(F.struct(*rest).alias("version"), blob.alias("blob")).join(findings.dropDuplicates(["blob"]), "blob")


def printed_spans(spans: str) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"),
                                                                     s["end"].cast("string"))))


def secrets_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Finds the secrets of all documents, with a ledger of their own."""
    found = scan_versions(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"),
                          work_dir(spark, f"secret-ledger-{uuid.uuid4().hex}"))

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("version.doc_id", *map(number, RULES), F.sha2(printed_spans("spans"), 256).alias("base_sha256"),
                        printed_spans("spans").alias("spans"))
