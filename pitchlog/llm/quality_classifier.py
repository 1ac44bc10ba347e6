"""A quality classifier on random-indexing word vectors.

Every token has a sparse random index vector. A token's meaning vector is the
sum of the index vectors of its neighbours over the whole corpus, kept in a
fixed number of hashed rows. A document is the average of its tokens' vectors
with a few plain statistics; a two-layer network maps it to a probability,
whose temperature is fitted on labelled documents held back from training.

The network learns from at most ``MAX_LABELLED`` labelled documents, those with
the smallest hashed ids; word vectors and scores cover all documents.

Defined results: a null or empty text is scored from zero vectors; repeated
rows are scored alike; a row without id has no label and counts as not held out;
an empty table gives no rows; without labels of both classes every score is the
share of good labels, or one half without any.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlog.session import new_run_dir

ROWS = 8192
SIZE = 48
NONZERO = 4
MAX_LABELLED = 50_000
DECISION = 0.3
TOKEN = re.compile(rb"[A-Za-z0-9\x80-\xff]+|[^\sA-Za-z0-9\x80-\xff]+")
STATISTICS = 4


def _token_hashes(text: str | None) -> np.ndarray:
    tokens = TOKEN.findall((text or "").encode("utf-8", "replace"))
    return np.fromiter(map(zlib.crc32, tokens), np.uint32, len(tokens))


def _index(hashes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Place and sign of the k-th nonzero of the tokens' index vectors."""
    mixed = (hashes.astype(np.uint64) + np.uint64(k)) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(33)) % np.uint64(SIZE)).astype(np.int64), ((mixed >> np.uint64(32)) & np.uint64(1)).astype(np.int8) * 2 - 1


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """This task's sums of neighbours' index vectors, as one row."""
    sums = np.zeros(ROWS * SIZE)
    for batch in batches:
        texts = [_token_hashes(t.as_py()) for t in batch["text"]]
        if not texts:
            continue
        hashes = np.concatenate(texts)
        document = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        near = np.flatnonzero(document[1:] == document[:-1])
        row = (hashes % ROWS).astype(np.int64) * SIZE
        for k in range(NONZERO):
            place, sign = _index(hashes, k)
            for this, other in ((near, near + 1), (near + 1, near)):
                sums += np.bincount(row[this] + place[other], weights=sign[other], minlength=ROWS * SIZE)
    yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], ["sums"])


def word_vectors(documents: DataFrame) -> np.ndarray:
    """One vector of length one for each hashed row, from the neighbours of all tokens of all documents."""
    parts = documents.select("text").mapInArrow(_contexts, "sums binary").rdd.map(lambda r: np.frombuffer(r[0]))
    total = np.zeros(ROWS * SIZE) if parts.isEmpty() else parts.treeReduce(np.add, depth=3)
    vectors = total.reshape(ROWS, SIZE)
    # What all words share tells nothing about one of them.
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1.0)
    vectors = vectors - vectors.mean(axis=0)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _pool(vectors) -> Callable:
    def features(text: str | None) -> np.ndarray:
        hashes, out = _token_hashes(text), np.zeros(SIZE + STATISTICS, np.float32)
        n = len(hashes)
        if n:
            rows, times = np.unique(hashes, return_counts=True)
            out[:SIZE] = times.astype(np.float32) @ vectors.value[rows % ROWS] / n
            upper = sum(1 for c in text if c.isupper())
            out[SIZE:] = np.log1p(n), len(rows) / np.sqrt(n), (times.astype(float) ** 2).sum() / n / n, upper / len(text)
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t.as_py()).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, pa.binary())], ["doc_id", "features"])

    return run


class Network:
    """Two layers, trained by Adam on the cross entropy of standardised features."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 400, rate: float = 0.01) -> None:
        rng = np.random.default_rng(5)
        self.prior, self.temperature = float(y.mean()) if len(y) else 0.5, 1.0
        self.center = x.mean(axis=0) if len(x) else np.zeros(x.shape[1])
        self.scale = x.std(axis=0) + 1e-6 if len(x) else np.ones(x.shape[1])
        self.parts: list[np.ndarray] = []
        if len(np.unique(y)) < 2:
            return
        held = rng.random(len(y)) < 0.15
        z, t = ((x - self.center) / self.scale)[~held], y[~held]
        self.parts = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
        first, second = [np.zeros_like(p) for p in self.parts], [np.zeros_like(p) for p in self.parts]
        for step in range(1, epochs + 1):
            at = rng.integers(0, len(t), min(len(t), 4096))
            a, b, c, d = self.parts
            h = np.maximum(z[at] @ a + b, 0)
            error = (1 / (1 + np.exp(-np.clip(h @ c + d, -30, 30))) - t[at]) / len(at)
            back = np.outer(error, c) * (h > 0)
            for k, g in enumerate((z[at].T @ back + 1e-4 * a, back.sum(axis=0), h.T @ error + 1e-4 * c, error.sum(keepdims=True))):
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                self.parts[k] = self.parts[k] - rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        if held.any():
            self.temperature = min(np.geomspace(0.25, 8, 60), key=lambda v: self._loss(x[held], y[held], v))

    def _logit(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.parts
        return np.maximum(((x - self.center) / self.scale) @ a + b, 0) @ c + d

    def _loss(self, x: np.ndarray, y: np.ndarray, temperature: float) -> float:
        signed = self._logit(x) / temperature * (1 - 2 * y)
        return float(np.logaddexp(0, signed).mean())

    def probability(self, x: np.ndarray) -> np.ndarray:
        if not self.parts:
            return np.full(len(x), self.prior)
        return 1 / (1 + np.exp(-np.clip(self._logit(x) / self.temperature, -30, 30)))


def _classify(network) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.frombuffer(b"".join(batch["features"].to_pylist()), np.float32).reshape(batch.num_rows, -1)
            score = network.value.probability(x.astype(np.float64))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score)], ["doc_id", "score"])

    return run


def score_quality(documents: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """(doc_id, score) for all ``documents``; labels of rows where ``held_out`` is true are never read."""
    spark = documents.sparkSession
    vectors = spark.sparkContext.broadcast(word_vectors(documents))
    path = new_run_dir(spark, "quality-features")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts.mapInArrow(_pool(vectors), "doc_id long, features binary").write.parquet(path)
    features = spark.read.parquet(path)
    known = labels.where(~held_out & F.col("quality").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "quality")
    rows = features.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "features").limit(MAX_LABELLED)
    rows = rows.select("features", "quality").toArrow()
    x = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float32).reshape(-1, SIZE + STATISTICS)
    network = Network(x.astype(np.float64), rows["quality"].to_numpy().astype(np.float64))
    return features.mapInArrow(_classify(spark.sparkContext.broadcast(network)), "doc_id long, score double")


def quality_scores_job(spark: SparkSession, tables: str) -> DataFrame:
    """The probability that a document is good; one document in five is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    documents, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    predicted = (F.col("score") >= DECISION).cast("int")
    return score_quality(documents, labels, held_out).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
