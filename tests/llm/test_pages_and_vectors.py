"""URL rules, archives and vector search against plain Python, odd rows included."""

from __future__ import annotations

import gzip

import duckdb
import numpy as np
import pandas as pd
import pytest

from pyspark.sql import functions as F

from fleetlens.llm import nearest, url_filter, warc


def test_url_rules_match_the_reference(spark):
    urls = ["http://example.org/es/x", "HTTP://WWW.Example.ORG/en/123?q=/es/", "https://a.com/fr/", "http://com/de/1#x", "x.org/",
            None, "", "http://notexample.org/es/", "http://example.org", "ftp://u@a.org:80/a/b://c", "http://a.net/de/", "http://é.org/\n/x"]
    pages = pd.DataFrame({"page_id": range(len(urls) + 1), "url": [*urls, urls[0]], "host": "clash", "rule": None})
    got = url_filter.url_verdicts(spark.createDataFrame(pages, "page_id bigint, url string, host string, rule string"),
                                  spark.createDataFrame(url_filter.PAGE_RULES, "rule_host string, rule_path string, verdict string"))
    con = duckdb.connect()
    con.register("pages", pages[["page_id", "url"]])
    assert sorted(map(tuple, got.collect())) == sorted(con.execute(url_filter.URL_VERDICTS_SQL).fetchall())


def test_long_lists_of_rules_stay_exact(spark):
    rules = spark.range(5000).selectExpr("concat('h', id, '.net') rule_host", "'/' rule_path", "'block' verdict")
    pages = spark.range(10_000).selectExpr("id page_id", "concat('http://www.h', id, '.net/') url")
    assert {r.page_id for r in url_filter.url_verdicts(pages, rules).where("verdict = 'block'").collect()} == set(range(5000))


def test_archives_come_back_whole(spark, tmp_path):
    bodies = ["a" * 50, "b", "a" * 50, None, "", "b", "é\r\n\r\n漢", "a" * 50]
    rows = [(i, f"http://x/ {i}\n", body, i) for i, body in enumerate(bodies)]
    rows += [rows[1], (None, None, "b", 0), (-5, None, "z", 0)] + [(100 + i, "u", "hot", 0) for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, records int").repartition(4)
    expected, first = [], {}
    for page_id, _, body, _ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (body or "").encode()
        revisit = data in first
        expected.append((page_id, len(data), warc.base32_sha1(data), "revisit" if revisit else "response", first.get(data)))
        first.setdefault(data, page_id)
    contents = []
    for name in ("one", "two"):  # many small shards and files, twice the same
        folder = str(tmp_path / name)
        manifest = warc.write_archive(pages, folder, file_bytes=1500, shard_bytes=20).collect()
        assert len(manifest) > 3 and sum(r.records for r in manifest) == len(rows)
        assert sorted(map(repr, map(tuple, warc.read_archive(spark, folder).collect()))) == sorted(map(repr, expected))
        contents.append({r.file: gzip.open(f"{folder}/{r.file}").read() for r in manifest})
    assert contents[0] == contents[1]


def test_an_empty_archive_has_no_records(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert warc.write_archive(pages, str(tmp_path / "none")).count() == 0
    assert warc.read_archive(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("block", [64, nearest.BLOCK])
def test_search_matches_all_products(spark, block):
    rng = np.random.default_rng(2)
    points = np.concatenate([rng.normal(c, 0.1, (300, 6)) for c in rng.normal(0, 1, (5, 6))])
    points[:200] = points[0]  # many equal vectors
    rows = [(i, [float(x) for x in np.float32(p)]) for i, p in enumerate(points)]
    odd = [(5000, None), (5050, [None] * 6), (5100, [float("nan")] * 6), (5150, [float("inf")] * 6), (None, [1.0] * 6)]
    got = nearest.nearest(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>").repartition(3),
                          "vec_id % 50 = 0", block=block)
    whole = np.floor(256 * np.float32(points).astype(np.float64)).astype(np.int64)
    expected = set()
    for q in range(0, len(points), 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(len(points)), -scores)) if i != q][:5]
        expected |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert set(map(tuple, got.collect())) == expected


def test_large_components_keep_their_scores(spark):
    rows = [(0, [1.0, 2.0]), (1, [3e5, 0.0]), (2, [4e5, 1.0]), (3, [-1e12, 5e11]), (4, [2e12, -9e11])]
    large = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    scores = {i: 256 * 256 * int(v[0] + 2 * v[1]) for i, v in rows[1:]}
    best = sorted(scores, key=scores.get, reverse=True)
    got = nearest.nearest(large, "vec_id = 0").orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(i, scores[i]) for i in best]
    with pytest.raises(Exception, match="exceeds 64 bits"):
        nearest.nearest(large, "vec_id = 4").collect()


def test_few_vectors_give_few_neighbours(spark):
    two = spark.createDataFrame([(0, [1.0]), (1, [2.0, 3.0])], "vec_id bigint, embedding array<float>")
    assert [tuple(r) for r in nearest.nearest(two, "vec_id = 0").collect()] == [(0, 1, 1, 256 * 512)]
    assert nearest.nearest(two.where("vec_id > 5"), "true").count() == 0


def test_filter_grows_with_its_list(spark):
    rules = spark.range(600_000).select(F.concat(F.lit("h"), "id").alias("rule_host"), F.lit("/").alias("rule_path"))
    words, blocks = url_filter.bloom_filter(rules)
    block, bits = url_filter._place(blocks)
    passes = F.get(words, block.cast("int")).bitwiseAND(bits) == bits
    assert rules.where(~passes).isEmpty()
    assert rules.withColumn("rule_path", F.lit("/other")).where(passes).count() < 0.03 * 600_000


def test_without_pages_or_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x"), (2, None)], "page_id int, url string")
    rules = spark.createDataFrame([("org", "/", "block")], "rule_host string, rule_path string, verdict string")
    assert url_filter.url_verdicts(pages.limit(0), rules).isEmpty()
    assert {r.verdict for r in url_filter.url_verdicts(pages, rules.limit(0)).collect()} == {"allow"}
