"""Toxicity by a convolutional text classifier trained in numpy.

A word is the sum of two hashed embeddings: one of the whole word, one of its first letters, so that unseen endings of a
known stem are understood. Filters over one, two and three words are max-pooled over the whole text and feed a logistic
output. Each language has a threshold of its own, set on all labelled rows that the model did not learn from.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm.decontaminate import words_of
from procurelens.llm.storage import saved
from procurelens.sources.tables import read_table

BUCKETS = 1 << 15
STEM_LETTERS = 4
WIDTHS = (1, 2, 3)
PADDING = max(WIDTHS) - 1
#: Most labelled rows, and most of their words, that one model learns from.
SAMPLE_ROWS, SAMPLE_WORDS = 12_000, 12_000_000
#: Words that are scored at a time.
STRETCH = 100_000
#: Steps per unit of log-odds in which scores are counted to set thresholds.
STEPS = 20


def hashed_words(text: bytes) -> np.ndarray:
    """Two bucket numbers per word, of the word and of its first letters; a text ends with two empty words."""
    words = words_of(text) or [b""]
    words += [b""] * PADDING
    stems = [w[:STEM_LETTERS] for w in words] if text.isascii() else [w.decode("utf-8", "replace")[:STEM_LETTERS].encode() for w in words]
    whole, stem = (np.fromiter(map(zlib.crc32, w), np.int64, len(w)) % BUCKETS for w in (words, stems))
    return np.stack([whole, stem + BUCKETS], axis=1).astype(np.int32)


@dataclass
class TextClassifier:
    """Embeddings, filters (width, word size, filters) and output weights."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    output_bias: float
    thresholds: dict[str | None, float] = field(default_factory=dict)

    @classmethod
    def new(cls, seed: int = 5, size: int = 12, filters: int = 8) -> TextClassifier:
        draw = np.random.default_rng(seed)
        kernels = [draw.normal(0, 0.3, (w, size, filters)).astype(np.float32) for w in WIDTHS]
        wide = filters * len(WIDTHS)
        return cls(draw.normal(0, 0.1, (2 * BUCKETS, size)).astype(np.float32), kernels, np.zeros(wide, np.float32),
                   draw.normal(0, 0.3, wide).astype(np.float32), 0.0)

    def responses(self, words: np.ndarray) -> Iterator[np.ndarray]:
        """The response of each width's filters at every place but the last two."""
        vectors, places = self.embedding[words[:, 0]] + self.embedding[words[:, 1]], len(words) - PADDING
        for kernel in self.filters:
            yield sum(vectors[i : places + i] @ kernel[i] for i in range(len(kernel)))

    def score(self, words: np.ndarray) -> float:
        """The probability of label 1. Long texts pass in stretches that overlap by the padding."""
        pooled = np.zeros(len(self.bias), np.float32)
        for start in range(0, len(words) - PADDING, STRETCH):
            tops = [r.max(axis=0) for r in self.responses(words[start : start + STRETCH + PADDING])]
            pooled = np.maximum(pooled, np.concatenate(tops) + self.bias)
        return float(1 / (1 + np.exp(-np.clip(pooled @ self.output + self.output_bias, -30, 30))))

    def learn(self, texts: list[np.ndarray], labels: np.ndarray, rate: float = 0.05) -> None:
        """One Adagrad step for a batch of texts; only the places that win the pooling pass on a gradient."""
        ends, words, tops, places = np.cumsum([len(t) for t in texts]), np.concatenate(texts), [], []
        starts = ends - [len(t) for t in texts]
        for response in self.responses(words):
            place = np.array([a + response[a : b - PADDING].argmax(axis=0) for a, b in zip(starts, ends)])
            tops.append(np.take_along_axis(response, place, axis=0))
            places.append(place)
        pooled = np.maximum(np.concatenate(tops, axis=1) + self.bias, 0)
        guess = 1 / (1 + np.exp(-np.clip(pooled @ self.output + self.output_bias, -30, 30)))
        error = ((guess - labels) / len(labels)).astype(np.float32)
        below = error[:, None] * self.output * (pooled > 0)
        self._move("output", self.output, pooled.T @ error, rate)
        bias = np.array([self.output_bias], np.float32)
        self._move("output_bias", bias, error.sum(keepdims=True), rate)
        self.output_bias = float(bias[0])
        self._move("bias", self.bias, below.sum(axis=0), rate)
        rows, steps, at = [], [], 0
        for number, (kernel, place) in enumerate(zip(self.filters, places)):
            own, at, slope = below[:, at : at + kernel.shape[2]], at + kernel.shape[2], np.zeros_like(kernel)
            for i in range(len(kernel)):
                word, stem = words[place + i, 0], words[place + i, 1]
                slope[i] = np.einsum("nfd,nf->df", self.embedding[word] + self.embedding[stem], own)
                step = (own[..., None] * kernel[i].T).reshape(-1, kernel.shape[1])
                rows += [word.ravel(), stem.ravel()]
                steps += [step, step]
            self._move(f"filter {number}", kernel, slope, rate)
        touched, index = np.unique(np.concatenate(rows), return_inverse=True)
        slope = np.zeros((len(touched), self.embedding.shape[1]), np.float32)
        np.add.at(slope, index, np.concatenate(steps))
        self._move("embedding", self.embedding, slope, rate, touched)

    def _move(self, name: str, values: np.ndarray, slope: np.ndarray, rate: float, rows=...) -> None:
        sums = self.__dict__.setdefault("_sums", {}).setdefault(name, np.full(values.shape, 1e-6, np.float32))
        sums[rows] += slope * slope
        values[rows] -= rate * slope / np.sqrt(sums[rows])


def _sample(docs: DataFrame, labels: DataFrame, most_words: int) -> list[tuple[np.ndarray, int, int]]:
    """Words, label and place of at most ``SAMPLE_ROWS`` labelled documents and ``most_words`` words of theirs.

    They are taken in the order of a hash of their ids, so every run has the same rows. A document that is longer than what is
    left is passed over.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [hashed_words(x.as_py()).tobytes() for x in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.select(["place", "toxic"]).columns, pa.array(words, pa.binary())], ["place", "toxic", "words"])

    known = _known(labels).orderBy("place").limit(SAMPLE_ROWS)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(known), "doc_id")
    found = saved(texts.mapInArrow(of, "place long, toxic integer, words binary"), "labelled_words")
    left, taken = most_words, []
    for place, size in sorted(found.groupBy("place").agg(F.sum(F.length("words") / 8)).collect()):
        if size <= left:
            left -= size
            taken.append((place,))
    chosen = found.join(F.broadcast(docs.sparkSession.createDataFrame(taken, "place long")), "place").select("place", "toxic", "words")
    rows = sorted(chosen.collect(), key=lambda r: (r["place"], r["words"]))
    return [(np.frombuffer(r["words"], np.int32).reshape(-1, 2), r["toxic"], r["place"]) for r in rows]


def _known(labels: DataFrame) -> DataFrame:
    """``(doc_id, toxic, place)``: one label per document, the lower one if they differ, and the hash that orders them."""
    known = labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.min("toxic").cast("integer").alias("toxic"))
    return known.withColumn("place", F.xxhash64("doc_id"))


def scores(docs: DataFrame, model: TextClassifier) -> DataFrame:
    """``(doc_id, lang, score)`` of every text, stored: no later step moves or reads the texts for it again."""
    known = docs.sparkSession.sparkContext.broadcast(model)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), pa.array(_scores(known.value, batch.column("text")), pa.float64())], ["doc_id", "lang", "score"])

    texts = docs.select("doc_id", _language(docs), "text")
    return saved(texts.mapInArrow(of, docs.select("doc_id").schema.add("lang", "string").add("score", "double")), "toxicity_scores")


def _score_counts(scored: DataFrame, labels: DataFrame, learnt: set[int]) -> dict[str | None, Counter[tuple[int, int]]]:
    """Per language, how many labelled documents outside ``learnt`` have each score, in steps of log-odds, and label."""
    places = scored.sparkSession.createDataFrame([(p,) for p in learnt], "place long")
    held = _known(labels).join(F.broadcast(places), "place", "left_anti")
    score = F.least(F.greatest("score", F.lit(1e-13)), F.lit(1 - 1e-13))
    met = scored.select("doc_id", "lang", F.rint(STEPS * F.ln(score / (1 - score))).cast("long").alias("step")).join(held, "doc_id")
    counts: dict[str | None, Counter[tuple[int, int]]] = {}
    for lang, toxic, step, n in met.groupBy("lang", "toxic", "step").count().collect():
        counts.setdefault(lang, Counter())[step, toxic] = n
    return counts


def _language(docs: DataFrame) -> Column:
    return (F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")).alias("lang")


def _best_threshold(counts: Counter[tuple[int, int]]) -> float:
    """The middle of the gap between scores at which the F1 score is best."""
    steps = sorted({step for step, _ in counts}, reverse=True)
    hits = np.cumsum([counts[step, 1] for step in steps])
    f1 = 2 * hits / (np.cumsum([counts[step, 0] + counts[step, 1] for step in steps]) + hits[-1])
    best = int(f1.argmax())
    below = steps[best + 1] if best + 1 < len(steps) else steps[best] - 1
    return float(1 / (1 + np.exp(-(steps[best] + below) / 2 / STEPS)))


def fit(docs: DataFrame, labels: DataFrame, passes: int = 6, most_words: int = SAMPLE_WORDS) -> tuple[TextClassifier, set[int]]:
    """A classifier of the labelled documents, and the places of those that it learnt from.

    A fifth of the sample is kept out of the training. Without both labels all texts score the share of label 1.
    """
    sample, model = _sample(docs, labels, most_words), TextClassifier.new()
    rows = [r for i, r in enumerate(sample) if i % 5]
    toxic = np.array([r[1] for r in rows], float)
    share = float(toxic.mean()) if rows else 0.0
    model.thresholds = {None: 0.5}
    if not 0 < share < 1:
        model.output[:], model.output_bias = 0, 30.0 * (2 * share - 1)
        return model, set()
    batch_rows = min(48, max(8, len(rows) // 60))  # small samples need more steps
    model.output_bias, draw = float(np.log(share / (1 - share))), np.random.default_rng(3)
    for _ in range(passes):
        order = draw.permutation(len(rows))
        for start in range(0, len(rows), batch_rows):
            batch = order[start : start + batch_rows]
            model.learn([rows[i][0] for i in batch], toxic[batch])
    model.__dict__.pop("_sums", None)
    return model, {r[2] for r in rows}


def thresholds(scored: DataFrame, labels: DataFrame, learnt: set[int], least_positive: int = 15) -> dict[str | None, float]:
    """The score from which on texts of a language count as toxic, from all labelled rows outside ``learnt``.

    Languages with fewer than ``least_positive`` toxic rows there share the common threshold, which stands under ``None``.
    """
    if not learnt:
        return {None: 0.5}
    counts = _score_counts(scored, labels, learnt)
    positive = lambda of: sum(n for (_, label), n in of.items() if label)
    common = sum(counts.values(), Counter())
    found = {None: _best_threshold(common) if positive(common) >= least_positive else 0.5}
    return found | {x: _best_threshold(own) for x, own in counts.items() if x and positive(own) >= least_positive}


def train(docs: DataFrame, labels: DataFrame, passes: int = 6, least_positive: int = 15) -> TextClassifier:
    """A classifier of the labelled documents, with a threshold per language. Repeated labels of a document count once."""
    model, learnt = fit(docs, labels, passes)
    if learnt:
        model.thresholds = thresholds(scores(docs, model), labels, learnt, least_positive)
    return model


def _scores(model: TextClassifier, texts: pa.Array) -> list[float]:
    return [model.score(hashed_words(x.as_py() or b"")) for x in texts.cast(pa.binary())]


def judged(scored: DataFrame, limits: dict[str | None, float]) -> DataFrame:
    """``scored`` with the column ``toxic``: whether the score reaches its language's threshold.

    Languages without a threshold of their own, null included, take the common one.
    """
    own = [F.lit(x) for lang, limit in limits.items() if lang for x in (lang, limit)]
    limit = F.coalesce(F.element_at(F.create_map(*own), F.col("lang")), F.lit(limits[None])) if own else F.lit(limits[None])
    return scored.withColumn("toxic", F.col("score") >= limit)


def without_toxic(docs: DataFrame, model: TextClassifier) -> DataFrame:
    """``docs`` without the rows whose text reaches the toxicity threshold of their language; null texts count as empty ones."""
    known = docs.sparkSession.sparkContext.broadcast(model)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column("lang").to_pylist() if "lang" in batch.schema.names else [None] * len(batch)
            limits = [known.value.thresholds.get(x, known.value.thresholds[None]) for x in languages]
            yield batch.filter(pa.array([score < limit for score, limit in zip(_scores(known.value, batch.column("text")), limits)], pa.bool_()))

    return docs.mapInArrow(of, docs.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learnt from four fifths of the labels; the other fifth can test it."""
    docs, part = read_table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    labels = read_table(spark, folder, "labels").filter(part != 0)
    model, learnt = fit(docs, labels)
    scored = scores(docs, model)
    return judged(scored, thresholds(scored, labels, learnt)).select(
        "doc_id", (part == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("integer").alias("predicted"), "toxic")
