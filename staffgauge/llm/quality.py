"""Text quality scores learnt from preferences between pairs of documents.

Each pair of a good and a bad labelled document says that the first is
preferred.  A Bradley-Terry model gives every document a score, linear in its
features, such that the logistic of a score difference is the chance of being
preferred.  The quantile of scores at the share of bad labels is the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgauge.llm.text import SPACED, span_hashes, text_slices, word_spans

#: Kinds of characters whose neighbourhoods are counted; the last is any other byte.
CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r",
    b".", b",;:", b"!", b"?", b"\"'()", b"|", b"-_/", b"*#$%&@+=~^", b"<>{}[]\\`", bytes(range(128, 256)),
)
_CLASS = np.full(256, len(CLASSES), np.uint8)
for _i, _chars in enumerate(CLASSES):
    _CLASS[np.frombuffer(_chars, np.uint8)] = _i
_N = len(CLASSES) + 1
N_FEATURES = _N * _N + 4
#: The score at the threshold.
CUT = 0.3


def features(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row for each text: shares of neighbouring character kinds, and how words repeat."""
    n, sizes = len(offsets) - 1, np.maximum(np.diff(offsets), 1)[:, None]
    rows = np.repeat(np.arange(n, dtype=np.int32), np.diff(offsets))
    kinds = _CLASS[text].astype(np.int32)
    pairs = rows[:-1] * (_N * _N) + kinds[:-1] * _N + kinds[1:]
    pairs = pairs[rows[:-1] == rows[1:]]
    shares = np.bincount(pairs, minlength=n * _N * _N).reshape(n, -1) / sizes
    starts, ends, first = word_spans(text, offsets, SPACED)
    keys, counts = span_hashes(text, starts, ends), np.diff(first)
    owner = np.repeat(np.arange(n), counts)
    per_word = 1 / np.maximum(counts, 1)
    same = [np.zeros(len(keys), bool) for _ in range(2)]
    for step, out in enumerate(same, 1):
        out[step:] = (keys[step:] == keys[:-step]) & (owner[step:] == owner[:-step])
    more = [np.bincount(owner[x], minlength=n) * per_word for x in same]
    length = np.bincount(owner, ends - starts, minlength=n) * per_word
    more += [np.log1p(length), np.minimum(counts, 5) / 5]
    return np.hstack([np.sqrt(shares), np.sqrt(more[0])[:, None], *(x[:, None] for x in more[1:])]).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the features, and the place of the threshold."""

    weights: np.ndarray
    threshold: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1, with ``CUT`` at the threshold."""
        above = np.clip(rows @ self.weights - self.threshold, -30, 30)
        return 1 / (1 + np.exp(-above) * (1 - CUT) / CUT)


def fit_preferences(
    rows: np.ndarray, good: np.ndarray, pairs: int = 40_000, ridge: float = 1.0
) -> QualityModel:
    """Fit the scores to ``pairs`` random pairs of a good and a bad row by Newton's method.

    With labels of one kind only there is no preference to learn: every row then
    scores the same, and above the threshold.
    """
    if good.all() or not good.any():
        return QualityModel(np.zeros(N_FEATURES, np.float32), -1.0)
    rng = np.random.default_rng(7)
    spread = rows.std(0) + 1e-3
    better = rng.choice(np.flatnonzero(good), pairs)
    worse = rng.choice(np.flatnonzero(~good), pairs)
    gaps = (rows[better] - rows[worse]) / spread
    weights = np.zeros(rows.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(np.clip(gaps @ weights, -30, 30)))
        slope = gaps.T @ chance - ridge * weights
        curve = (gaps * (chance * (1 - chance))[:, None]).T @ gaps + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    weights /= spread
    threshold = np.quantile(rows @ weights, 1 - good.mean(), method="midpoint")
    return QualityModel(weights.astype(np.float32), float(threshold))


def train_quality(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000) -> QualityModel:
    """Learn from labelled documents: ``labels`` has ``doc_id`` and ``quality``, 1 for good.

    At most ``max_labels`` labels are used, picked by a hash of their id.  Null labels,
    and ids with both labels, are left out.
    """
    sample = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("good"), F.max("quality").alias("most"))
        .where("good = most")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labels)
        .select("doc_id", F.col("good").cast("int").alias("good"))
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, offsets in text_slices(batch.column("text")):
                rows = [x.tobytes() for x in features(text, offsets)]
                good = batch.column("good").slice(row, len(rows))
                yield pa.RecordBatch.from_arrays([good, pa.array(rows, pa.binary())], ["good", "row"])

    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("good", "text")
    got = labelled.mapInArrow(measure, "good int, row binary").toPandas()
    if got.empty:
        return fit_preferences(np.empty((0, N_FEATURES), np.float32), np.empty(0, bool))
    rows = np.frombuffer(b"".join(got["row"]), np.float32).reshape(len(got), -1)
    return fit_preferences(rows, got["good"].to_numpy() == 1)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The score of each whole text, one row for each row of ``docs``.

    Only the text decides.  A null text scores as an empty one.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, offsets in text_slices(batch.column("text")):
                scores = model.score(features(text, offsets)).astype(np.float64)
                ids = batch.column("doc_id").slice(row, len(scores))
                yield pa.RecordBatch.from_arrays([ids, pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` whose text scores at or above the threshold, all columns unchanged."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, offsets in text_slices(batch.column("text")):
                good = model.score(features(text, offsets)) >= CUT
                yield batch.slice(row, len(good)).filter(pa.array(good))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: str = "doc_id", share: int = 5):
    """Whether a document is kept apart from training: one in ``share``, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % share == 0, F.lit(False))


def run_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents with a model learnt from those not held out."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out())
    scores = score_quality(docs, train_quality(docs, labels))
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted")
    )
