"""Divergence of sources against plain Python, and the pointer sort against sorted words."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetlens.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, term string, total int"


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def model(rows, least, top):
    counts, groups, documents = defaultdict(Counter), defaultdict(set), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        counts[lang, source].update(terms_of(text))
        documents[lang].update(set(terms_of(text)))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= least]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p, q = {s: shares(counts[lang, s]) for s in sources}, shares(whole)
        for s in sources:
            pairs = [(-sum((p[s][t] - p[r][t]) ** 2 // (p[s][t] + p[r][t]) for t in kept), r) for r in sources - {s}]
            own = [(-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", pairs), ("term", own)):
                ranked = sorted(found, key=lambda x: (x[0], x[1].encode()))
                out |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1)
                        if part == "pair" or rank <= top}
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up documents of several languages and sources, with null, empty and odd texts, and repeated rows."""
    rng = np.random.default_rng(8)
    words = ["The", "the", "internationalisation", "internationalisations", "internationalise", "a", "é", "漢字", "ÀB", "x" * 100,
             "x" * 100 + "y", *(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))]
    weights = rng.random((4, len(words))) ** 3
    out = []
    for i in range(300):
        at = int(rng.integers(0, 4))
        text = "".join(f"{w}{sep}" for w, sep in zip(rng.choice(words, 30, p=weights[at] / weights[at].sum()), rng.choice([" ", "1", "\n", "_\0"], 30)))
        out.append((i, text, ["en", "de", None][i % 3], [None, "a", "b", "hot"][at]))
    out += [(900, None, "en", "silent"), (901, "12 !", "en", "silent"), (902, "few words", "xx", "a"), (903, "", "xx", "b"), (904, None, None, None)]
    return [(*r, "clash", 1) for r in [*out, out[0], out[0]]]


@pytest.mark.parametrize("slice_bytes", [300, divergence.SLICE_BYTES])
def test_terms_are_counted_in_slices(rows, slice_bytes, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(divergence, "SLICE_BYTES", slice_bytes)  # the small one cuts documents
    batch = pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (2, 3, 1)], names=["lang", "source", "text"])
    got, documents = Counter(), Counter()
    for part in divergence._term_counts(iter([batch.slice(0, 100), batch.slice(100)])):
        for r in part.to_pylist():
            got[r["lang"], r["source"], r["term"]] += r["occurrences"]
            documents[r["lang"], r["source"], r["term"]] += r["documents"]
    expected, in_documents = Counter(), Counter()
    for _, text, lang, source, *_ in rows:
        expected.update((lang or "", source or "", t) for t in terms_of(text))
        in_documents.update((lang or "", source or "", t) for t in set(terms_of(text)))
    assert +got == expected and +documents == in_documents
    assert {k[:2] for k in got if k[2] is None} == {(r[2] or "", r[3] or "") for r in rows}


def test_divergence_matches_plain_python(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for least, top in ((10, 10), (1, 3)):
        got = divergence.source_divergence(docs, least, top).collect()
        assert len(got) == len(set(got)) and set(map(tuple, got)) == model(rows, least, top)


def test_no_documents_or_no_common_terms(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    assert divergence.source_divergence(none).count() == 0
    few = spark.createDataFrame([(1, "a b", "en", "s"), (2, "c", "en", "r")], "doc_id bigint, text string, lang string, source string")
    few.write.parquet(f"{tmp_path}/documents.parquet")
    got = divergence.divergence_of_sources(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in got} == {("en", "s", "pair", "r", 0, 1), ("en", "r", "pair", "s", 0, 1)}
