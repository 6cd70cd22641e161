"""Small dimensions and size-checked broadcasts.

Fixed-size catalogues of the product (event subtypes, rules, settings,
policies) are tiny whatever the fleet size. They are read with a bounded action
so a report can turn them into literals: a list of subtype ids pushes down to
the event scan as an ``IN`` filter, and a literal map replaces a join. Every
such read checks its size and falls back to a plain join when over the bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bound on rows collected from a fixed-size dimension; beyond it, reports join instead.
MAX_DIMENSION_ROWS = 20_000
# Bound on rows of a stored table that every task may hold whole; beyond it, tasks hold their parts.
BROADCAST_ROWS = 250_000


def bounded_rows(df: DataFrame, max_rows: int = MAX_DIMENSION_ROWS) -> list | None:
    """The rows of ``df`` if it has at most ``max_rows`` rows, else None."""
    rows = df.limit(max_rows + 1).collect()
    return None if len(rows) > max_rows else rows


def checked_broadcast(df: DataFrame, max_rows: int = MAX_DIMENSION_ROWS) -> DataFrame:
    """Broadcast hint for ``df`` only when its row count is within the bound."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def literal_map(rows: list, key: str, value: str) -> Column | None:
    pairs = []
    for r in rows:
        if r[key] is not None:
            pairs += [F.lit(r[key]), F.lit(r[value])]
    return F.create_map(*pairs) if pairs else None


def lookup(ev: DataFrame, dim: DataFrame, key: str, how: str = "inner",
           max_rows: int = MAX_DIMENSION_ROWS) -> DataFrame:
    """Joins a small dimension ``dim`` (unique on ``key``) to ``ev``.

    Within the bound the dimension becomes literals: an ``IN`` filter on the
    key (for an inner join, pushed to the scan) and literal-map lookups for its
    other columns, so the large side is never shuffled. Beyond the bound it is
    a normal join that AQE plans.
    """
    rows = bounded_rows(dim, max_rows)
    if rows is None:
        return ev.join(dim, key, how)
    out = ev
    if how == "inner":
        ids = sorted({r[key] for r in rows if r[key] is not None})
        out = out.filter(F.col(key).isin(ids)) if ids else out.filter(F.lit(False))
    for c in dim.columns:
        if c == key:
            continue
        m = literal_map(rows, key, c)
        dtype = dim.schema[c].dataType
        value = F.try_element_at(m, F.col(key)) if m is not None else F.lit(None)
        out = out.withColumn(c, value.cast(dtype))
    return out


_SESSION_CACHE: dict = {}


def table_stamp(t, name: str):
    """(path, newest modification time, application) of a file-backed table, else None."""
    if name in t.overrides or t.fmt == "jdbc":
        return None
    sc = t.spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(t.path(name))
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    st = fs.getFileStatus(path)
    times = [st.getModificationTime()]
    if st.isDirectory():
        times += [f.getModificationTime() for f in fs.listStatus(path)]
    return t.path(name), max(times), sc.applicationId


def cached(t, table: str, key, compute):
    """A small value derived from ``table``, computed once per catalog and reused
    within the session while the table's files are unchanged."""
    memo_key = (table, key)
    if memo_key in t.memo:
        return t.memo[memo_key]
    stamp = table_stamp(t, table)
    full = None if stamp is None else (stamp, key)
    if full is not None and full in _SESSION_CACHE:
        value = _SESSION_CACHE[full]
    else:
        value = compute()
        if full is not None:
            _SESSION_CACHE[full] = value
    t.memo[memo_key] = value
    return value


def hashed(t, table: str, dim: DataFrame) -> DataFrame:
    """``dim``, columns of the stored ``table``, with the join hint that keeps events out of memory.

    Many events share a few keys or have none, so sorting events by key would hold very many in
    one task. Here every task holds its part of ``dim`` and events pass by. A small table is
    broadcast.
    """
    few = cached(t, table, ("rows up to", BROADCAST_ROWS), lambda: t.table(table).limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS)
    return F.broadcast(dim) if few else dim.hint("shuffle_hash")


def subtype_dimension(t, locale: int = 1033) -> DataFrame:
    """(subtype, subtype_text) for one locale; at most one row per subtype.

    Read once per catalog; within the size bound it is served as a local
    relation, so filtering and collecting it later runs on the driver alone.
    """
    dim = (t.subtypes.filter(F.col("locale_id") == locale)
           .select(F.col("event_subtype_id").alias("subtype"),
                   F.col("loc_text").alias("subtype_text")))
    def read():
        rows = bounded_rows(dim)
        return None if rows is None else [tuple(r) for r in rows]

    rows = cached(t, "event_subtypes", ("locale", locale), read)
    if rows is None:
        return dim
    return t.spark.createDataFrame(rows, dim.schema)
