"""Quality scores from a hashed word n-gram logistic regression trained with FTRL updates.

Tokens are words and runs of punctuation.  A token equal to the one before it counts as a repeat, so
that repetition is seen with words the model never met.  Single tokens, pairs and pairs of token
shapes are hashed into a fixed number of features, and a text's score is a sparse dot product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.llm.common import small_slices, stage
from dwell.llm.words import ngram_hashes, word_hashes

BITS = 18
_TOKEN = re.compile(r"\w+|[^\w\s]+")
_REPEAT = np.uint64(0x5EED)


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of a text, ascending, and their values; the last feature is always on.

    Values are the square roots of the features' shares, so long and short texts weigh alike.
    """
    hashes = word_hashes(_TOKEN.findall(text or ""))
    if len(hashes) > 1:
        hashes[1:][hashes[1:] == hashes[:-1]] = _REPEAT
    grams = np.concatenate([ngram_hashes(hashes, n) for n in (1, 2)]) >> np.uint64(64 - BITS)
    numbers, counts = np.unique(grams.astype(np.int32), return_counts=True)
    values = np.sqrt(counts / max(1, len(grams)), dtype=np.float32)
    return np.append(numbers, np.int32(2**BITS)), np.append(values, np.float32(1))


def train_ftrl(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, *, epochs: int,
               alpha: float, beta: float, l1: float, l2: float) -> np.ndarray:
    """Weights by follow-the-regularised-leader with one learning rate per feature."""
    z, n = np.zeros(2**BITS + 1), np.zeros(2**BITS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) <= l1, 0.0, pull / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(epochs):
        for (at, values), label in zip(examples, labels):
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label
            gradient = error * values
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    return weights(slice(None)).astype(np.float32)


def learn_quality(docs: DataFrame, labels: DataFrame, *, max_examples: int = 24_000,
                  shard_examples: int = 4_000, least_updates: int = 12_000, alpha: float = 2.0, beta: float = 1.0, l1: float = 0.005,
                  l2: float = 0.0) -> np.ndarray:
    """Fit the model on ``labels`` (``doc_id``, ``quality`` 0 or 1) and the texts of ``docs``.

    At most ``max_examples`` labels, the first in hash order, are used; their ids are a small table.
    Parts of about ``shard_examples`` train alone, in as many passes as give ``least_updates``, and
    their weights are averaged.  Labels that are null or
    without a document do not count.  Without any label the model is neutral and scores 0.5.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .select(F.col("doc_id").alias("_id"), "quality")
              .orderBy(F.xxhash64("_id"), "_id").limit(max_examples))
    chosen = stage(chosen, "quality-labels")
    shards = max(1, round(chosen.count() / shard_examples))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            found = [features(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["shard"], batch["doc_id"], batch["quality"],
                 pa.array([f[0].tobytes() for f in found], pa.binary()),
                 pa.array([f[1].tobytes() for f in found], pa.binary())],
                names=["shard", "doc_id", "quality", "at", "values"])

    def train(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        order = np.random.default_rng(1).permutation(table.num_rows)
        examples = [(np.frombuffer(a, np.int32), np.frombuffer(v, np.float32))
                    for a, v in zip(table["at"].to_pylist(), table["values"].to_pylist())]
        weights = train_ftrl([examples[i] for i in order], table["quality"].to_numpy()[order],
                             epochs=-(-least_updates // table.num_rows), alpha=alpha, beta=beta, l1=l1, l2=l2)
        return pa.table({"n": pa.array([table.num_rows], pa.int64()),
                         "weights": pa.array([weights.tobytes()], pa.binary())})

    examples = (docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("_id"))
                .select((F.abs(F.xxhash64("doc_id", F.lit(1))) % shards).alias("shard"), "doc_id",
                        F.col("quality").cast("int").alias("quality"), "text")
                .mapInArrow(extract, "shard long, doc_id long, quality int, at binary, values binary"))
    parts = examples.groupBy("shard").applyInArrow(train, "n long, weights binary").collect()
    total = np.zeros(2**BITS + 1)
    for part in parts:
        total += np.frombuffer(part["weights"], np.float32) * part["n"]
    return (total / max(1, sum(part["n"] for part in parts))).astype(np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray, threshold: float = 0.3) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``; a null text scores like an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in small_slices(batches):
            sums = np.array([float(model[at] @ values)
                             for at, values in map(features, batch["text"].to_pylist())])
            scores = 1 / (1 + np.exp(-np.clip(sums, -35, 35)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(scores, pa.float64()),
                 pa.array((scores >= threshold).astype(np.int32))], names=["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")
