"""Operators on documents against plain Python over small tables, odd rows included."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlens.llm import exact_duplicates, mixing, near_duplicates, packing, secret_scan, shards, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, size int, line string"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, null, empty, blank, short and very long texts, repeated rows."""
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(rng.choice(words, 60)) for _ in range(60)]
    for base in texts[:6]:
        for k in range(5):
            copy = base.split()
            copy[7 * k] = f"changed{k}"
            texts.append(" ".join(copy))
        texts += [base, base.upper(), base.replace(" ", "\n ")]
    texts += [None, "", " \t\n", "one", "one", "two words", " ".join(rng.choice(words, 30_000)), "é\u00a0é 漢字"]
    out = [(i, t, ["en", None][i % 2], [None, "a", "b", "a"][i % 4], i, "x") for i, t in enumerate(texts)]
    return [*out, out[3], (None, "without an id", None, "b", 1, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text, width):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i: i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_all_pairs(docs, rows, width):
    sets = {i: shingle_set(text, width) for i, text, *_ in rows if i is not None}
    root = {i: i for i in sets}
    for _ in sets:  # until nothing moves
        before = dict(root)
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    got = near_duplicates.near_duplicates(docs, width).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]


def test_exact_duplicates_match_plain_grouping(docs, rows):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    for capacity in (4, exact_duplicates.CAPACITY):  # a small one splits buckets
        got = exact_duplicates.exact_duplicates(docs, capacity).collect()
        assert len(got) == len(rows)
        by_hash = {hashlib.sha256(k.encode()).hexdigest(): v for k, v in groups.items()}
        for r in got:
            members = by_hash[r.text_sha256]
            assert (r.keep_id, r.group_size) == (min(members)[1], len(members))
            assert r.kept == (r.doc_id == r.keep_id)
    kept = exact_duplicates.without_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_mix_meets_its_targets(docs, rows):
    got = mixing.copies(docs, keep=["doc_id", "source"]).select("doc.*", "size", "source_size", "target", "copies").collect()
    assert sorted(r.size for r in got) == sorted(len(WORD.findall(t or "")) for _, t, *_ in rows)
    total = sum(r.size for r in got)
    targets = {r.source: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(total)
    longest = max(r.size for r in got)
    for source, target in targets.items():
        own = [r for r in got if r.source == source]
        assert own[0].source_size == sum(r.size for r in own) and target <= 3 * own[0].source_size
        assert abs(sum(r.size * r.copies for r in own) - target) <= longest
    assert all(0 <= r.copies <= 3 for r in got)
    mixed = mixing.mixed_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in got)


def test_targets_share_out_what_is_over_the_limit(spark):
    sources = spark.createDataFrame([("a", 10, 0), ("b", 1000, 1), ("c", 1000, 2)], "source string, size bigint, first bigint")
    got = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    assert got == pytest.approx({"a": 30, "b": 1980 * 2 / 3, "c": 1980 / 3})


def test_boundaries_are_the_best_of_all():
    lengths, counts = np.array([1, 2, 5, 9, 10, 40]), np.array([5, 1, 7, 2, 3, 1])

    def padded(bounds):
        return sum(c * min(b for b in bounds if b >= n) for n, c in zip(lengths, counts))

    from itertools import combinations
    best = min(padded((*some, 40)) for some in combinations(lengths[:-1], 2))
    assert padded(packing.best_boundaries(lengths, counts, 3)) == best


def test_batches_hold_every_row_within_the_budget(docs, rows):
    got = packing.pack(docs, buckets=4, batch_tokens=500).toPandas()
    assert sorted(got["n_tokens"]) == sorted(len(WORD.findall(t or "")) for _, t, *_ in rows)
    assert (got["n_tokens"] <= got["padded_length"]).all() and got["padded_length"].nunique() <= 4
    batches = got.groupby("batch_id").agg(total=("padded_length", "sum"), n=("place", "size"), last=("place", "max"))
    assert ((batches["total"] <= 500) | (batches["n"] == 1)).all() and (batches["last"] == batches["n"] - 1).all()
    assert list(batches.index) == list(range(len(batches)))


def test_rows_with_an_id_stay_before_those_without(spark):
    rows = spark.createDataFrame([(None, "a  b   c"), (7, "a b c"), (5, "a bc"), (None, "alone")], "doc_id int, text string")
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates.exact_duplicates(rows).collect()}
    assert got == {(None, 7, 3, False), (7, 7, 3, True), (5, 7, 3, False), (None, None, 1, True)}


def test_mix_takes_rows_with_maps(docs):
    more = docs.withColumn("tags", F.create_map(F.lit("size"), F.col("size")))
    size = F.when(F.col("copies") > 0, F.col("size") * F.col("copies"))
    assert mixing.copies(more).agg(F.sum(size)).first() == mixing.copies(docs).agg(F.sum(size)).first()
    assert mixing.mixed_sources(more).columns == more.columns


def test_shards_are_even_and_keep_copies_together(spark):
    copies = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 1000, -1).when(
        F.col("id") < 2000, F.floor(F.col("id") / 5)).alias("same"))
    got = shards.balanced_shards(copies, ["same"], shards=7).select("doc.doc_id", "shard", "slot").toPandas()
    counts = got.groupby("shard")["slot"].agg(["size", "min", "max", "nunique"])
    assert len(counts) == 7 and counts["size"].max() - counts["size"].min() <= 1 and sorted(got["doc_id"]) == list(range(3000))
    assert (counts["min"] == 0).all() and (counts["max"] == counts["size"] - 1).all() and (counts["nunique"] == counts["size"]).all()
    small = got[got["doc_id"].between(1000, 1999)]
    assert (small.groupby(small["doc_id"] // 5)["shard"].nunique() == 1).mean() > 0.95


def test_refused_groups_move_on_whole(spark):
    fours = spark.range(8000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2668, -1).otherwise(F.floor(F.col("id") / 4)).alias("same"))
    got = shards.balanced_shards(fours, ["same"]).select("doc.doc_id", "shard").where("doc_id >= 2668").toPandas()
    assert (got.groupby(got["doc_id"] // 4)["shard"].nunique() > 1).mean() < 0.02


def test_groups_that_fit_a_shard_stay_whole(spark):
    sizes = [250, 100, 80, 50, 30, 3, 3]  # of 1,000 rows in 10 shards
    of = [g for g, n in enumerate(sizes) for _ in range(n)]
    rows = spark.createDataFrame([(i, of[i] if i < len(of) else None) for i in range(1000)], "doc_id bigint, same int").repartition(4)
    got = shards.balanced_shards(rows, ["same"], shards=10).select("doc.doc_id", "shard").toPandas()
    assert sorted(got["doc_id"]) == list(range(1000)) and (got["shard"].value_counts() == 100).all()
    spread = got[got["doc_id"] < len(of)].groupby(lambda i: of[got["doc_id"][i]])["shard"].nunique()
    assert list(spread) == [3, 1, 1, 1, 1, 1, 1]


def test_secrets_are_scanned_once(spark, docs, tmp_path):
    # Made-up credentials.
    texts = ["password = hunter22", "token:ab secret=token:abcdefgh", "AKIA" + "A1" * 10 + " " + "0f" * 12, None, "ſecret=abcdefgh"]
    first = spark.createDataFrame([(i, t, "p") for i, t in enumerate(texts)], "doc_id bigint, text string, blob string")
    ledger = str(tmp_path / "ledger")
    got = {r.version.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.scan_versions(first, ledger).collect()}
    assert got == {0: [("assign", 0, 19)], 1: [], 2: [("access", 0, 24), ("hex", 25, 49)], 3: [], 4: []}
    again = secret_scan.scan_versions(first.union(spark.createDataFrame([(9, texts[0], "q"), (10, "new", "q")], first.schema)), ledger)
    assert again.count() == 7 and spark.read.parquet(ledger).count() == 6


def test_classifier_finds_held_out_documents():
    # Made-up texts; a phrase of two words marks one label.
    rng = np.random.default_rng(1)
    texts, labels = [], rng.integers(0, 2, 600)
    for label in labels:
        words = [f"w{i}" for i in rng.integers(0, 200, 80)]
        words[10:12] = ["vile", "grub"] if label else ["nice", "grub"]
        texts.append(" ".join(words))
    buckets = list(toxicity.word_buckets(texts))
    model = toxicity.calibrate(toxicity.fit(buckets[:300], labels[:300]), buckets[300:400], labels[300:400], ["en"] * 100)
    found = np.array([model.score(t) >= 0.5 for t in buckets[400:]])
    assert (found == labels[400:]).mean() > 0.95
    assert 0 <= model.score(np.array([], dtype=np.int32)) <= 1


@pytest.mark.parametrize("labelled", [(), (0,), (1,), (0, 1)])
def test_new_documents_are_judged_by_the_labelled_ones(spark, tmp_path, labelled):
    # Made-up texts; one word marks the toxic ones.
    def text(i, toxic):
        return " ".join([*(f"w{(i * 7 + k * k) % 50}" for k in range(20)), "vile" if toxic else "nice"])

    schema = "doc_id bigint, text string, lang string"
    spark.createDataFrame([(i, text(i, i % 2), "en") for i in range(200)], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(200) if i % 2 in labelled], "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    new = spark.createDataFrame([(i, text(i, i >= 1020), "en") for i in range(1000, 1040)], schema)
    kept = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, new, str(tmp_path)).collect()}
    assert kept == set(range(1000, 1020 if len(labelled) == 2 else 1040))


def test_few_toxic_examples_leave_clean_documents_alone(spark):
    # Made-up texts; one word marks the toxic ones, none of which is among every fourth row.
    rng = np.random.default_rng(4)
    rows = [(i, " ".join([*(f"w{k}" for k in rng.integers(0, 50, 30)), "vile" if i in range(0, 36, 4) else "nice"]), "en",
             int(i in range(0, 36, 4))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")
    kept = toxicity.without_toxic(docs, toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic")))
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows if not r[3]}


def test_empty_tables_give_empty_results(spark, none):
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    for result in (near_duplicates.near_duplicates(none), exact_duplicates.exact_duplicates(none), mixing.mixed_sources(none),
                   packing.pack(none), shards.balanced_shards(none, ["text"]),
                   toxicity.without_toxic(none, toxicity.train(none, labels))):
        assert result.count() == 0
