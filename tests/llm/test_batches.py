"""Python steps on documents get few long texts at a time."""

import numpy as np
import pyarrow as pa
import pytest

from fleetlens.llm import near_duplicates, toxicity

#: What a step may get at once: a batch ends with the row that reaches the bound.
MOST = 6 << 20


@pytest.fixture(scope="module")
def long_texts(spark):
    """Made-up documents of 200,000 characters each, 16 MB in one partition."""
    return spark.range(80).selectExpr("id AS doc_id", "'en' AS lang", "repeat(concat('word', id, ' of a text '), 12000) AS text").coalesce(1)


def test_near_duplicates_get_few_long_texts_at_once(long_texts, monkeypatch):
    sketches = near_duplicates._sketches

    def watched(width):
        def run(batches):
            def small():
                for batch in batches:
                    assert batch.nbytes <= MOST
                    yield batch
            yield from sketches(width)(small())
        return run

    monkeypatch.setattr(near_duplicates, "_sketches", watched)
    assert near_duplicates.near_duplicates(long_texts).count() == 80


def test_toxicity_gets_few_long_texts_at_once(long_texts, monkeypatch):
    buckets = toxicity.word_buckets

    def watched(texts):
        assert sum(map(len, texts)) <= MOST
        return buckets(texts)

    monkeypatch.setattr(toxicity, "word_buckets", watched)
    assert toxicity.without_toxic(long_texts, toxicity._untrained()).count() == 80


def test_parts_do_not_depend_on_batches():
    parts, words = [0, 0, 0, 2, 2, 5], [np.full(3, i, dtype=np.int32).tobytes() for i in range(6)]
    table = pa.table({"part": parts, "toxic": [0, 1, 0, 1, 1, 0], "words": words})
    found = [[(part, labels.tolist(), [int(t[0]) for t in texts]) for part, labels, texts in toxicity._by_part(iter(table.to_batches(n)))]
             for n in (1, 2, 6)]
    assert found == [[(0, [0, 1, 0], [0, 1, 2]), (2, [1, 1], [3, 4]), (5, [0], [5])]] * 3
