"""How far the vocabulary of each source lies from the other sources and from its language.

Terms are counted without splitting texts: in each slice of an Arrow text buffer, pointers to the
starts of terms are sorted by the bytes they point at, eight bytes at a time, going deeper only
where terms still agree (multikey quicksort). Equal runs of pointers give each term's occurrences
and documents by source. Spark adds up the slices; all that follows is joins and exact integers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.operators.numbering import stored

#: Bytes of text whose pointers are sorted together.
SLICE_BYTES = 1 << 22
COUNTS = "lang string, source string, term string, occurrences bigint, documents bigint"

#: Terms are runs of ASCII letters and everything beyond ASCII; only A-Z have another case here.
_IN_TERM = np.array([byte >= 128 or chr(byte).isalpha() for byte in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _keys(raw: np.ndarray, starts: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The next eight bytes at ``starts`` as numbers that sort like them; beyond ``left`` bytes all are zero."""
    eight = np.ndarray(len(raw) - 7, dtype=">u8", buffer=raw, strides=(1,))
    unused = (8 * (8 - np.clip(left, 1, 8))).astype(np.uint64)
    keys = eight[np.minimum(starts, len(eight) - 1)].astype(np.uint64) >> unused << unused
    return np.where(left > 0, keys, np.uint64(0))


def sorted_pointers(raw: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, first): pointers sorted by term, equal ones as they came, and whether each starts a new term.

    ``raw`` ends in eight spare bytes; terms contain no zero byte.
    """
    keys = _keys(raw, starts, sizes)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.ones(len(order), dtype=bool)
    first[1:] = keys[1:] != keys[:-1]
    at, depth = np.arange(len(order)), 0
    while len(at):
        depth += 8
        alone = first[at] & np.append(first, True)[at + 1]
        at = at[~alone & (sizes[order[at]] >= depth)]
        if not len(at):
            break
        run, items = np.cumsum(first[at]), order[at]
        keys = _keys(raw, starts[items] + depth, sizes[items] - depth)
        moved = np.lexsort((keys, run))
        order[at], keys = items[moved], keys[moved]
        first[at[1:]] |= keys[1:] != keys[:-1]
    return order, first


def _counted(raw: np.ndarray, edges: np.ndarray, groups: np.ndarray) -> Iterator[tuple[int, bytes, int, int]]:
    """(group, term, occurrences, documents) of the documents between ``edges``, which are sorted by group."""
    low = np.zeros(len(raw) + 8, dtype=np.uint8)
    low[: len(raw)] = _LOWER[raw]
    inside = _IN_TERM[raw]
    before, after = np.append(False, inside[:-1]), np.append(inside[1:], False)
    filled = edges[:-1] < edges[1:]
    before[edges[:-1][filled]] = False
    after[edges[1:][filled] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    if not len(starts):
        return
    order, first = sorted_pointers(low, starts, ends - starts)
    document = (np.searchsorted(edges, starts, side="right") - 1)[order]
    group = groups[document]
    new_document = first | (np.diff(document, prepend=-1) != 0)
    heads = np.flatnonzero(first | (np.diff(group, prepend=-1) != 0))
    text, lead = low.tobytes(), order[heads]
    yield from zip(group[heads].tolist(), (text[a:b] for a, b in zip(starts[lead].tolist(), ends[lead].tolist())),
                   np.diff(heads, append=len(order)).tolist(), np.add.reduceat(new_document, heads, dtype=np.int64).tolist())


def _long_document(raw: np.ndarray) -> Iterator[tuple[int, bytes, int, int]]:
    """The terms of one document that is cut, between terms, into several slices."""
    total: Counter[bytes] = Counter()
    start = 0
    while start < len(raw):
        end = min(start + SLICE_BYTES, len(raw))
        while end < len(raw) and _IN_TERM[raw[end]]:
            end += 1
        part = raw[start:end]
        for _, term, occurrences, _ in _counted(part, np.array([0, len(part)]), np.zeros(1, dtype=np.int64)):
            total[term] += occurrences
        start = end
    for term, occurrences in total.items():
        yield 0, term, occurrences, 1


def _slices(edges: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of documents of up to ``SLICE_BYTES``, or of one document."""
    start = 0
    while start < len(edges) - 1:
        end = max(start + 1, int(np.searchsorted(edges, edges[start] + SLICE_BYTES, side="right")) - 1)
        yield start, end
        start = end


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["lang", "source", "term", "occurrences", "documents"]
    for batch in batches:
        rows = pa.table([c.cast(pa.large_string()).fill_null("") for c in batch.columns], names=["lang", "source", "text"])
        rows = rows.sort_by([("lang", "ascending"), ("source", "ascending")]).combine_chunks()
        if not len(rows):
            continue
        lang, source, text = (rows.column(i).chunk(0) for i in range(3))
        same = np.ones(len(rows), dtype=bool)
        for column in (lang, source):
            same[1:] &= pc.equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        group = np.cumsum(~same)
        heads = pa.array(np.flatnonzero(np.diff(group, prepend=-1)))
        langs, sources = lang.take(heads).cast(pa.string()), source.take(heads).cast(pa.string())
        # A row without a term makes every group known, even one without terms.
        nothing = pa.array(np.zeros(len(heads), dtype=np.int64))
        yield pa.RecordBatch.from_arrays([langs, sources, pa.nulls(len(heads), pa.string()), nothing, nothing], names=names)
        edges = np.frombuffer(text.buffers()[1], dtype=np.int64)[text.offset: text.offset + len(text) + 1]
        if edges[0] == edges[-1]:
            continue
        raw = np.frombuffer(text.buffers()[2], dtype=np.uint8)
        for start, end in _slices(edges):
            part = raw[edges[start]: edges[end]]
            if len(part) > SLICE_BYTES:
                found = [(int(group[start]), *rest) for _, *rest in _long_document(part)]
            else:
                found = list(_counted(part, edges[start: end + 1] - edges[start], group[start:end]))
            if found:
                at, terms, occurrences, documents = zip(*found)
                at = pa.array(at, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [langs.take(at), sources.take(at), pa.array(terms, pa.binary()).cast(pa.string()),
                     pa.array(occurrences, pa.int64()), pa.array(documents, pa.int64())], names=names)


def term_counts(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """(lang, source, term, occurrences, documents); each group also has one row without a term."""
    columns = docs.select(*(F.col(c).cast("string") for c in (lang_col, source_col, text_col)))
    return (columns.mapInArrow(_term_counts, COUNTS).groupBy("lang", "source", "term")
            .agg(F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents")))


def _share(occurrences: str, total: str, terms: str) -> Column:
    """A term's smoothed share in billionths, from 1 up; exact for counts of any size."""
    return F.expr(f"1 + (CAST(1000000000 AS DECIMAL(10)) * ({occurrences} + 2)) div ({total} + 2 * {terms})")


def _apart(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})"


def source_divergence(docs: DataFrame, least_documents: int = 10, top: int = 10, lang_col: str = "lang",
                      source_col: str = "source", text_col: str = "text") -> DataFrame:
    """(lang, source, part, item, value, rank): how each source differs from the others of its language.

    Part ``pair`` compares the source with every other source ``item`` over all terms that at least
    ``least_documents`` documents of the language have. Part ``term`` lists the ``top`` terms that the
    source uses more than its language does. Null languages, sources and texts count as empty ones. Every
    row is a document, repeated ones too. Sources without terms are compared as well; without common terms
    all pairs have the value 0. Texts of any length are read whole, in slices. An empty table gives no rows.
    """
    counts = stored(term_counts(docs, lang_col, source_col, text_col), "terms")
    known = counts.where("term IS NOT NULL")
    kept = stored(known.groupBy("lang", "term").agg(F.sum("occurrences").alias("in_lang"), F.sum("documents").alias("documents"))
                  .where(F.col("documents") >= least_documents).drop("documents"), "kept")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    used = known.drop("documents").join(kept, ["lang", "term"])
    totals = used.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"))
    groups = stored(counts.where("term IS NULL").select("lang", "source").join(totals, ["lang", "source"], "left")
                    .join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"])
                    .withColumn("unseen", F.when(F.col("terms") > 0, _share("0", "total", "terms")).otherwise(1)), "groups")
    shares = stored(used.join(groups, ["lang", "source"])
                    .select("lang", "source", "term", "occurrences", "unseen", _share("occurrences", "total", "terms").alias("p"),
                            _share("in_lang", "lang_total", "terms").alias("q")), "shares")

    own = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                       F.expr(_apart("p", "q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    terms = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    # A pair's value is the sum over all kept terms. It starts from every term being unseen in both sources,
    # adds what changes with the terms of each source alone, and corrects the terms that both use.
    a, b = groups.alias("a"), groups.alias("b")
    pairs = a.join(b, F.expr("a.lang = b.lang AND a.source <> b.source")).selectExpr(
        "a.lang", "a.source", "b.source AS item", "a.unseen AS p0", "b.unseen AS q0", "a.terms")
    unseen = pairs.select("lang", "source", "item", F.expr(f"terms * ({_apart('p0', 'q0')})").alias("value"))
    levels = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("n"))
    alone = (levels.join(pairs, ["lang", "source"])
             .select("lang", "source", "item", F.expr(f"n * ({_apart('p', 'q0')} - {_apart('p0', 'q0')})").alias("value"))
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    both = (shares.alias("a").join(shares.alias("b"), F.expr("a.lang = b.lang AND a.term = b.term AND a.source < b.source"))
            .select("a.lang", "a.source", F.col("b.source").alias("item"),
                    F.expr(f"{_apart('a.p', 'b.p')} - {_apart('a.p', 'b.unseen')} - {_apart('a.unseen', 'b.p')}"
                           f" + {_apart('a.unseen', 'b.unseen')}").alias("value"))
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    def turned(df: DataFrame) -> DataFrame:
        return df.selectExpr("lang", "item AS source", "source AS item", "value")

    values = (unseen.union(alone).union(turned(alone)).union(both).union(turned(both))
              .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return (values.select("lang", "source", F.lit("pair").alias("part"), "item", "value")
            .withColumn("rank", F.row_number().over(order)).union(terms))


def divergence_of_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Compares the sources of the documents by the terms they use."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
