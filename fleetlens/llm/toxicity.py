"""Toxicity of whole texts by a small convolutional classifier trained in numpy.

Words hash into an embedding table; filters over one, two and three words slide over
the text, each keeps its strongest response, and a logistic layer weighs those. The model
is fitted on all labelled documents and scores every document, each where it lies. Scores depend on the text alone. For decisions, each language gets the
threshold that served its own held-back labelled rows best.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.text import PUNCTUATION, words_of
from fleetlens.operators.numbering import stored
from fleetlens.session import with_small_batches

WIDTHS = (1, 2, 3)
FILTERS, DIMENSIONS, VOCABULARY = 8, 8, 1 << 20
#: Parts of about this many labelled documents are learned from side by side.
PART = 4_000
EPOCHS, BATCH, RATE = 8, 32, 0.01
#: Words in fewer documents say nothing general; they keep a zero vector, as do unseen ones.
LEAST_DOCUMENTS = 4
#: Training starts with one dimension that holds how much more often toxic documents have a word, smoothed by this many.
SMOOTHING = 3
#: A language needs this many documents of both labels for a threshold of its own.
LEAST_OF_LANGUAGE = 20
#: The intercept of a model that has learned nothing; its scores are next to 0.
CLEAN = -30.0


@dataclass
class Model:
    """``tables[k][j]`` is what filters of ``WIDTHS[k]`` words respond to each known word at place ``j``.

    ``index`` numbers the known words; all others are 0.
    """

    index: np.ndarray
    tables: list[np.ndarray]
    biases: np.ndarray
    weights: np.ndarray
    intercept: float
    thresholds: dict[str, float]
    threshold: float = 0.5

    def features(self, words: np.ndarray) -> np.ndarray:
        """The strongest response of every filter; a text too short for a filter gives it 0."""
        words, out = self.index[words], np.zeros(len(WIDTHS) * FILTERS, dtype=np.float32)
        for k, table in enumerate(self.tables):
            n = len(words) - WIDTHS[k] + 1
            if n > 0:
                response = table[0][words[:n]]
                for j in range(1, WIDTHS[k]):
                    response = response + table[j][words[j: j + n]]
                out[k * FILTERS: (k + 1) * FILTERS] = response.max(axis=0)
        return np.maximum(out + self.biases, 0)

    def margin(self, words: np.ndarray) -> float:
        return float(np.clip(self.features(words) @ self.weights + self.intercept, -30, 30))

    def score(self, words: np.ndarray) -> float:
        return float(_sigmoid(self.margin(words)))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def word_buckets(texts) -> Iterator[np.ndarray]:
    for words in words_of(texts, PUNCTUATION):
        yield (words & np.uint64(VOCABULARY - 1)).astype(np.int32)


#: All parameters stand in rows of ``DIMENSIONS``: a row for each known word, then the filters, biases, weights and intercept.
_SHAPES = [*((w, DIMENSIONS, FILTERS) for w in WIDTHS), (len(WIDTHS) * FILTERS,), (len(WIDTHS) * FILTERS,), (1,)]
_TAIL = -(-sum(int(np.prod(shape)) for shape in _SHAPES) // DIMENSIONS)


def _views(values: np.ndarray) -> tuple:
    """Embedding, filters, biases, weights and intercept as views of the rows that hold them."""
    tail, parts, at = values[-_TAIL:].reshape(-1), [], 0
    for shape in _SHAPES:
        size = int(np.prod(shape))
        parts.append(tail[at: at + size].reshape(shape))
        at += size
    return values[:-_TAIL], parts[:len(WIDTHS)], *parts[len(WIDTHS):]


def _start(seen: np.ndarray, documents: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray] | None:
    """The numbers of the known words, and (parameters, sums of their squared gradients) before training.

    ``seen`` counts the documents of each label that have a word, ``documents`` all of each label. Without documents
    of both labels, or words that enough of them share, there is nothing to learn from.
    """
    known = seen.sum(axis=0) >= LEAST_DOCUMENTS
    if not (documents.all() and known.any()):
        return None
    rng = np.random.default_rng(seed)
    index = np.where(known, np.cumsum(known), 0).astype(np.int32)
    odds = np.log((seen[:, known] + SMOOTHING) / (documents[:, None] + 2 * SMOOTHING))
    state = np.full((2, known.sum() + 1 + _TAIL, DIMENSIONS), 1e-3, dtype=np.float32)
    embedding, filters, biases, weights, intercept = _views(state[0])
    embedding[:] = rng.normal(0, 0.01, embedding.shape)
    embedding[1:, 0] = odds[1] - odds[0]
    embedding[0] = 0
    for own in filters:
        own[:] = rng.normal(0, 0.1, own.shape)
        own[:, 0] = np.abs(own[:, 0]) + 0.3 / len(own)
    biases[:], intercept[:] = 0, 0
    weights[:] = np.abs(rng.normal(0, 0.3, len(weights)))
    return index, state


def _learn(state: np.ndarray, texts: list[np.ndarray], labels: np.ndarray, share: float, rng: np.random.Generator) -> None:
    """One pass of AdaGrad over texts of known words, in random order; changes ``state``.

    ``share`` is the share of toxic documents; both labels weigh the same in total.
    """
    (embedding, filters, biases, weights, intercept), squares = _views(state[0]), _views(state[1])

    def step(parameter: np.ndarray, total: np.ndarray, gradient: np.ndarray, rows=slice(None)) -> None:
        total[rows] += gradient ** 2
        parameter[rows] -= RATE * gradient / np.sqrt(total[rows])

    importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    for batch in np.array_split(rng.permutation(len(texts)), -(-len(texts) // BATCH)):
        pooled = np.zeros((len(batch), len(biases)), dtype=np.float32)
        places = np.full(pooled.shape, -1, dtype=np.int64)
        for i, doc in enumerate(batch):
            vectors = embedding[texts[doc]]
            for k, w in enumerate(WIDTHS):
                n = len(vectors) - w + 1
                if n > 0:
                    response = sum(vectors[j: j + n] @ filters[k][j] for j in range(w))
                    at = response.argmax(axis=0)
                    own = slice(k * FILTERS, (k + 1) * FILTERS)
                    places[i, own], pooled[i, own] = at, response[at, np.arange(FILTERS)]
        active = np.maximum(pooled + biases, 0)
        error = (_sigmoid(active @ weights + intercept) - labels[batch]) * importance[batch] / len(batch)
        back = error[:, None] * weights * (active > 0)
        words = np.concatenate([texts[doc] for doc in batch])
        starts = np.cumsum([0, *(len(texts[doc]) for doc in batch[:-1])])
        rows, moves, new_filters = [], [], [np.zeros_like(f) for f in filters]
        for k, w in enumerate(WIDTHS):
            own = slice(k * FILTERS, (k + 1) * FILTERS)
            i, f = np.nonzero(back[:, own] * (places[:, own] >= 0))
            strength, at = back[i, own.start + f][:, None], starts[i] + places[i, own.start + f]
            for j in range(w):
                np.add.at(new_filters[k][j].T, f, strength * embedding[words[at + j]])
                rows.append(words[at + j])
                moves.append(strength * filters[k][j].T[f])
        step(weights, squares[3], active.T @ error)
        step(intercept, squares[4], error.sum(keepdims=True))
        step(biases, squares[2], back.sum(axis=0))
        for old, total, new in zip(filters, squares[1], new_filters):
            step(old, total, new)
        used, at = np.unique(np.concatenate(rows), return_inverse=True)
        if len(used):
            total = np.zeros((len(used), DIMENSIONS), dtype=np.float32)
            np.add.at(total, at, np.concatenate(moves).astype(np.float32))
            step(embedding, squares[0], total * (used > 0)[:, None], used)


def _model(index: np.ndarray, state: np.ndarray) -> Model:
    embedding, filters, biases, weights, intercept = _views(state[0])
    return Model(index, [np.stack([embedding @ f[j] for j in range(len(f))]) for f in filters], biases, weights,
                 float(intercept[0]), {})


def _untrained() -> Model:
    """Knows no word and finds every text clean."""
    none = np.zeros(len(WIDTHS) * FILTERS, dtype=np.float32)
    return Model(np.zeros(VOCABULARY, dtype=np.int32), [np.zeros((w, 1, FILTERS), dtype=np.float32) for w in WIDTHS],
                 none, none, CLEAN, {})


def _documents_with(texts: Iterable[np.ndarray], labels: Iterable[int]) -> np.ndarray:
    """How many texts of each label have each word."""
    seen = np.zeros((2, VOCABULARY), dtype=np.int64)
    for text, label in zip(texts, labels):
        seen[int(label), np.unique(text)] += 1
    return seen


def fit(texts: list[np.ndarray], labels: np.ndarray, seed: int = 5) -> Model:
    """Trains on word buckets at hand; :func:`train` does the same on tables of any size."""
    labels = np.asarray(labels, dtype=np.float32)
    begun = _start(_documents_with(texts, labels), np.array([(labels == y).sum() for y in (0, 1)]), seed)
    if begun is None:
        return _untrained()
    index, state = begun
    texts, rng = [index[text] for text in texts], np.random.default_rng(seed)
    for _ in range(EPOCHS):
        _learn(state, texts, labels, labels.mean(), rng)
    return _model(index, state)


def _best_threshold(scores: np.ndarray, clean: np.ndarray, toxic: np.ndarray, share: float) -> float:
    """The middle of the widest gap that separates the labels with the fewest errors.

    ``clean`` and ``toxic`` count the documents with each of the ascending ``scores``. Errors count as among
    documents of which ``share`` are toxic.
    """
    edges = np.concatenate([[0.0], scores, [1.0]])
    missed = np.concatenate([[0], np.cumsum(toxic)])
    false = clean.sum() - np.concatenate([[0], np.cumsum(clean)])
    errors = missed * share / toxic.sum() + false * (1 - share) / clean.sum()
    gaps = np.where(errors <= errors.min() + 1e-9, np.diff(edges), -1)
    at = int(gaps.argmax())
    return float((edges[at] + edges[at + 1]) / 2)


def _calibrated(model: Model, counts: pd.DataFrame, share: float | None, least: int) -> Model:
    """:func:`calibrate` from the number of documents for each (lang, margin, toxic)."""
    def table(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        by_margin = rows.pivot_table(index="margin", columns="toxic", values="n", aggfunc="sum", fill_value=0)
        return by_margin.index.to_numpy(dtype=float), *(by_margin[y].to_numpy() if y in by_margin else np.zeros(len(by_margin)) for y in (0, 1))

    margins, clean, toxic = table(counts)
    if not (clean.sum() and toxic.sum() and model.index.any()):
        return model
    share = toxic.sum() / (clean.sum() + toxic.sum()) if share is None else share
    cut = np.clip(_best_threshold(_sigmoid(margins), clean, toxic, share), 1e-6, 1 - 1e-6)
    moved = float(np.log(cut / (1 - cut)))
    model.intercept -= moved
    for lang, rows in counts.dropna(subset=["lang"]).groupby("lang"):
        margins, clean, toxic = table(rows)
        if min(clean.sum(), toxic.sum()) >= least:
            model.thresholds[lang] = _best_threshold(_sigmoid(margins - moved), clean, toxic, share)
    return model


def calibrate(model: Model, texts: list[np.ndarray], labels: np.ndarray, langs: list[str | None],
              share: float | None = None, least: int = LEAST_OF_LANGUAGE) -> Model:
    """Moves the intercept so that 0.5 separates the labels best, and finds each language's threshold.

    ``share`` is the share of toxic documents elsewhere, if it differs. A language needs
    ``least`` documents of both labels for a threshold of its own. A model that knows no word stays as it is.
    """
    return _calibrated(model, pd.DataFrame({"lang": langs, "margin": [model.margin(t) for t in texts],
                                            "toxic": np.asarray(labels, dtype=np.int64), "n": 1}), share, least)


def _word_lists(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x, dtype=np.int32) for x in column.to_pylist()]


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [x.tobytes() for x in word_buckets(batch.column(2).to_pylist())]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(rows, pa.binary())], names=["doc_id", "lang", "words"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, clean, toxic): the documents of each label with a word, from rows (toxic, words)."""
    seen = np.zeros((2, VOCABULARY), dtype=np.int64)
    for batch in batches:
        seen += _documents_with(_word_lists(batch.column(1)), batch.column(0).to_pylist())
    words = np.flatnonzero(seen.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (words.astype(np.int32), *seen[:, words])], names=["word", "clean", "toxic"])


_MOVES = [f"m{i}" for i in range(2 * DIMENSIONS)]
#: Moves are summed as whole numbers of this size, so that the order of summing changes nothing.
_UNIT = 2.0 ** -24


def _moves(before: np.ndarray, after: np.ndarray, documents: int) -> pa.RecordBatch:
    """What a part of the documents changed: (row, documents, moves times documents)."""
    rows = np.flatnonzero((before != after).any(axis=(0, 2)))
    moved = np.concatenate(after[:, rows].astype(np.float64) - before[:, rows], axis=1)
    columns = [rows.astype(np.int32), np.full(len(rows), documents, dtype=np.int64),
               *np.rint(moved * (documents / _UNIT)).astype(np.int64).T]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["row", "documents", *_MOVES])


def _by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """(part, labels, texts) of rows (part, toxic, words) that follow each other, however they are cut into batches.

    A part of far more than its share of rows comes in several pieces.
    """
    part, labels, texts = None, [], []
    for batch in batches:
        for own, label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), _word_lists(batch.column(2))):
            if texts and (own != part or len(texts) == 2 * PART):
                yield part, np.array(labels, dtype=np.float32), texts
                labels, texts = [], []
            part = own
            labels.append(label)
            texts.append(text)
    if texts:
        yield part, np.array(labels, dtype=np.float32), texts


def _pass_over(shared, share: float, epoch: int):
    """Trains on each part of the documents by itself, from the common state on; rows are (part, toxic, words)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, before = shared.value
        part, after, documents = None, before, 0
        for own, toxic, texts in _by_part(batches):
            if own != part:
                if documents:
                    yield _moves(before, after, documents)
                part, after, documents = own, before.copy(), 0
            _learn(after, [index[words] for words in texts], toxic, share, np.random.default_rng([epoch, part]))
            documents += len(texts)
        if documents:
            yield _moves(before, after, documents)
    return run


def _train_on(rows: DataFrame, seed: int = 5) -> Model:
    """Trains on all ``rows`` (part, toxic, words), which lie together by part.

    In each epoch every part is learned from where it lies, beginning with the same parameters. Then each
    parameter moves by the mean over the documents of the parts that moved it.
    """
    documents = dict(rows.groupBy("toxic").count().collect())
    documents = np.array([documents.get(y, 0) for y in (0, 1)])
    counts = (rows.select("toxic", "words").mapInArrow(_count_words, "word int, clean bigint, toxic bigint")
              .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
              .where(F.col("clean") + F.col("toxic") >= LEAST_DOCUMENTS).toArrow())
    seen = np.zeros((2, VOCABULARY), dtype=np.int64)
    for y, name in enumerate(("clean", "toxic")):
        seen[y, counts["word"].to_numpy()] = counts[name].to_numpy()
    begun = _start(seen, documents, seed)
    if begun is None:
        return _untrained()
    index, state = begun
    schema = ", ".join(["row int", "documents bigint", *(f"{m} bigint" for m in _MOVES)])
    for epoch in range(EPOCHS):
        shared = rows.sparkSession.sparkContext.broadcast((index, state))
        moves = (rows.select("part", "toxic", "words").mapInArrow(_pass_over(shared, documents[1] / documents.sum(), epoch), schema)
                 .groupBy("row").agg(*(F.sum(c).alias(c) for c in ("documents", *_MOVES))).toArrow())
        shared.destroy()
        mean = np.stack([moves[m].to_numpy() for m in _MOVES], axis=1) * _UNIT / moves["documents"].to_numpy()[:, None]
        for plane, moved in zip(state, np.split(mean, 2, axis=1)):
            plane[moves["row"].to_numpy()] += moved.astype(np.float32)
    return _model(index, state)


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fits the model on all labelled ``docs`` (doc_id, text, lang).

    ``labels`` holds doc_id and toxic (0 or 1; other values are left out). A quarter of the documents, by hashed
    id, is kept from the filters and sets the thresholds; where that quarter lacks a label, all documents
    set them. Without rows of both labels no text counts as toxic.
    """
    labels = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    n, share = labels.agg(F.count("*"), F.avg("toxic")).first()
    parts = 1 + n // PART
    order = F.xxhash64("doc_id")
    # Words travel as numbers, which take far less room than the texts; each task holds its part of the labels.
    rows = stored(with_small_batches(docs).select("doc_id", "lang", "text").mapInArrow(_buckets, "doc_id bigint, lang string, words binary")
                  .join(labels.hint("shuffle_hash"), "doc_id")
                  .withColumn("part", F.pmod(order, F.lit(parts)).cast("int"))
                  .withColumn("held", F.pmod(F.xxhash64("doc_id", F.lit("held")), F.lit(4)) == 0)
                  .repartition(parts, "part").sortWithinPartitions("part", order, "doc_id", "toxic", "words"), "labelled")
    model = _train_on(rows.where("NOT held"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def margin(words: pd.Series) -> pd.Series:
        return pd.Series([round(shared.value.margin(np.frombuffer(x, dtype=np.int32)) * 64) / 64 for x in words], dtype="float64")

    counts = (rows.select("held", "lang", "toxic", F.pandas_udf(margin, "double")("words").alias("margin"))
              .groupBy("held", "lang", "toxic", "margin").agg(F.count("*").alias("n")).toPandas())
    held = counts[counts["held"].astype(bool)]
    return _calibrated(model, held if held["toxic"].nunique() == 2 else counts, share, LEAST_OF_LANGUAGE)


def with_scores(docs: DataFrame, model: Model, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the score of every whole text; null and empty texts score as texts without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(words) for words in word_buckets(texts)], dtype="float64")

    return with_small_batches(docs).withColumn(name, F.pandas_udf(score, "double")(text_col))


def threshold_of(model: Model, lang: str = "lang"):
    """The threshold of a row's language, or the common one."""
    chosen = F.lit(model.threshold)
    for name, value in model.thresholds.items():
        chosen = F.when(F.col(lang) == name, value).otherwise(chosen)
    return chosen


def without_toxic(docs: DataFrame, model: Model, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that reach the threshold of their language."""
    rows = docs.select(F.struct("*").alias("doc"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    return with_scores(rows, model).where(F.col("score") < threshold_of(model)).select("doc.*")


def learning_rows(labels: DataFrame) -> DataFrame:
    """Labelled rows to learn from; a fifth, by checksum of the id, stays held out for measuring."""
    return labels.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document; ``toxic`` applies its language's threshold, ``predicted`` 0.5."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs, learning_rows(spark.read.parquet(f"{folder}/labels.parquet")))
    return with_scores(docs, model).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        (F.col("score") >= threshold_of(model)).alias("toxic"))
