"""What is computed from a folder of tables, against plain Python over made-up documents."""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlens.llm import mixing, secret_scan, shards, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string"
SECRETS = {
    "assign": (re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A), 1, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}


def text_of(rng, toxic) -> str:
    """Made-up words; one of them marks the toxic texts."""
    return " ".join([*(f"w{k}" for k in rng.integers(0, 300, 20)), "vile" if toxic else "nice",
                     *(f"w{k}" for k in rng.integers(0, 300, 20))])


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """(folder, rows): 240 documents, every third one toxic, with exact and near copies of some clean ones."""
    rng = np.random.default_rng(8)
    rows = [(i, text_of(rng, i % 3 == 0), "en", "web") for i in range(240)]
    rows += [(1000 + i, rows[i][1].replace(" ", "\n"), "en", "web") for i in range(1, 90, 3)]
    rows += [(2000 + i, rows[i][1] + "changed", "en", "web") for i in range(2, 90, 3)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 240 and i % 3 == 0)) for i, *_ in rows], "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    return folder, rows


def test_corpus_keeps_each_clean_text_once(spark, corpus):
    got = [r.doc_id for r in corpus_pipeline.run(spark, corpus[0]).select("doc_id").collect()]
    assert sorted(got) == [i for i in range(240) if i % 3]


def test_toxicity_of_held_out_documents(spark, corpus):
    folder, rows = corpus
    got = {r.doc_id: r for r in toxicity.toxicity_of_documents(spark, folder).collect()}
    assert set(got) == {i for i, *_ in rows}
    for i, r in got.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)
    held_out = [r.predicted == int("vile" in text) for i, text, *_ in rows if (r := got[i]).held_out]
    assert len(held_out) > 30 and np.mean(held_out) > 0.9


def test_secrets_shards_and_mix_of_odd_documents(spark, tmp_path):
    # Made-up credentials.
    texts = [None, "", " \n", "password = hunter22, Api_Key:'abc' token=\"x.y/z=12\"", "ſecret=abcdefgh", "é漢 SECRET : abcdefgh",
             "AKIA" + "Z9" * 9, "AKIA" + "Z9" * 7, "0f" * 12 + " " + "ab" * 11, "secret=" + "0a" * 20, "token:ab secret=token:abcdefgh"]
    rows = [(i, texts[i % len(texts)], None, [None, "a", "b"][i % 3]) for i in range(400)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")

    found = {r.doc_id: r for r in secret_scan.secrets_of_documents(spark, str(tmp_path)).collect()}
    dealt = {r.doc_id: r for r in shards.sharded_documents(spark, str(tmp_path)).collect()}
    mixed = {r.doc_id: r for r in mixing.mixed_documents(spark, str(tmp_path)).collect()}
    assert len(found) == len(dealt) == len(mixed) == len(rows)
    for i, text, _, source in rows:
        spans = sorted((m.start(), n, kind, m.end()) for n, (kind, (pattern, group, least)) in enumerate(SECRETS.items())
                       for m in pattern.finditer(text or "") if len(m[group]) >= least)
        printed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        assert found[i].base_sha256 == hashlib.sha256(printed.encode()).hexdigest(), (text, printed, found[i].spans)
        assert [found[i][f"n_{k}"] for k in SECRETS] == [sum(s[2] == k for s in spans) for k in SECRETS]
        data = (text or "").encode()
        assert (dealt[i]["size"], dealt[i].text_crc32) == (len(data) + 16, zlib.crc32(data))
        assert mixed[i]["size"] == len(WORD.findall(text or "")) and 0 <= mixed[i].taken <= 3 * mixed[i]["size"]
        assert mixed[i].source_size == sum(len(WORD.findall(t or "")) for _, t, _, s in rows if s == source)
    for shard in range(40):
        assert sorted(r.slot for r in dealt.values() if r.shard == shard) == list(range(10))


def test_every_labelled_document_is_learned_from(spark, monkeypatch):
    # Made-up texts; each toxic one has one of 300 words that mark them.
    rng = np.random.default_rng(6)
    docs = spark.createDataFrame([(i, f"w{rng.integers(50)} {'vile' if i % 2 else 'nice'}{i % 600} w{rng.integers(50)}", "en", i % 2)
                                  for i in range(9600)], "doc_id bigint, text string, lang string, toxic int").repartition(6)
    counted, start = [], toxicity._start
    monkeypatch.setattr(toxicity, "_start", lambda seen, documents, seed: counted.append((seen, documents)) or start(seen, documents, seed))
    model = toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    (seen, documents), = counted
    learned = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("held")), F.lit(4)) != 0)
    assert documents.sum() == learned.count()
    assert seen[:, next(toxicity.word_buckets(["nice0"]))[0]].tolist() == [learned.where("text LIKE '% nice0 %'").count(), 0]
    kept = {r.toxic: r["count"] for r in toxicity.without_toxic(docs, model).groupBy("toxic").count().collect()}
    assert kept[0] > 4700 and kept.get(1, 0) < 100
