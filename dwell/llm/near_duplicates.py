"""Near-duplicate documents: an n-gram Jaccard join with Bayesian candidate pruning.

1. Texts with equal sets of word n-grams form one class; only one text per class is compared.
2. Classes that share a band of MinHash values are candidates.  Their values are compared a few at a
   time, and a pair is dropped as soon as the posterior probability that its similarity reaches the
   threshold falls below the tolerance.
3. What is left is verified exactly on the n-grams themselves.

A bucket or group of any size is dealt out in pairs of blocks, and each block pair reports sums and a
spanning forest instead of pairs.  So rows grow with the number of documents, not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwell.llm.common import small_slices, stage
from dwell.llm.components import connected_components
from dwell.llm.words import shingles

VALUES = 128
#: MinHash values in a band: texts of similarity 0.8 share none of the 32 bands once in 20 million.
BAND = 4
#: Values compared between two looks at the posterior.
STEP = 16
BLOCK = 1024
#: Rows that one task gets at a time, on average.
SHARD_ROWS = 30_000


def minhash(grams: np.ndarray, seed: int = 3) -> np.ndarray:
    """``VALUES`` MinHash values of 16 bits each."""
    rng = np.random.default_rng(seed)
    flips = rng.integers(0, 2**32, VALUES, np.uint32)[:, None]
    factors = rng.integers(0, 2**31, VALUES, np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
    least = np.full(VALUES, 2**32 - 1, np.uint32)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 2048):
        np.minimum(least, ((short[start:start + 2048] ^ flips) * factors).min(axis=1), out=least)
    # The least values have few high bits, so fold the low ones in.
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.uint16)


def least_matches(threshold: float, tolerance: float) -> np.ndarray:
    """After 1, 2, ... ``STEP``s of values: how many must agree for a pair to stay.

    With a uniform prior and m of n values equal, the similarity is Beta(m + 1, n - m + 1)
    distributed, and it reaches t with the probability that a binomial(n + 1, t) is at most m.
    """
    bounds = []
    for n in range(STEP, VALUES + 1, STEP):
        total, m = 0.0, 0
        while m <= n:
            total += comb(n + 1, m) * threshold**m * (1 - threshold)**(n + 1 - m)
            if total >= tolerance:
                break
            m += 1
        bounds.append(m)
    return np.array(bounds)


def _signatures(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            sets = [shingles(text, n) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"],
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                 pa.array([minhash(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                names=["doc_id", "text_hash", "content", "signature"])
    return run


def _block_pairs(rows: DataFrame, key: str, sizes: DataFrame, block: int) -> DataFrame:
    """``rows`` with ``left``, ``right`` and ``own``: each pair of blocks of a key meets once.

    ``sizes`` has the number of rows per key.  A key with up to ``block`` rows is one block.
    """
    blocks = F.ceil(F.col("_n") / block).cast("int")
    sized = (rows.join(sizes.select(F.col(key).alias("_key"), F.col("n").alias("_n")), F.col(key) == F.col("_key"))
             .withColumn("own", F.pmod(F.xxhash64("id", F.lit(2)), blocks).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1))))
    return (sized.withColumn("left", F.least("own", "_other")).withColumn("right", F.greatest("own", "_other"))
            .drop("_key", "_n", "_other"))


def _shard(rows: DataFrame, *key: str) -> Column:
    """A shard number by key; shards hold about ``SHARD_ROWS`` rows whatever the input's size."""
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    return F.pmod(F.xxhash64(*key), F.lit(shards))


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of equal rows."""
    if not len(columns[0]):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    starts = np.flatnonzero(new)
    return starts, np.diff(np.append(starts, len(new)))


def _pairs(starts: np.ndarray, sizes: np.ndarray, at_a_time: int = 200_000):
    """All pairs of rows within each run, in arrays of bounded length."""
    for size in np.unique(sizes[sizes > 1]):
        runs = starts[sizes == size]
        for first in range(int(size) - 1):
            others = np.arange(first + 1, size)
            for at in range(0, len(runs), max(1, at_a_time // len(others))):
                some = runs[at:at + max(1, at_a_time // len(others)), None]
                yield np.broadcast_to(some + first, (len(some), len(others))).ravel(), (some + others).ravel()


def _linked(nodes: int, left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """For each node the least node that it is connected to."""
    label = np.arange(nodes)
    if left:
        a, b = np.concatenate(left), np.concatenate(right)
        while True:
            least = np.minimum(label[a], label[b])
            before = label.copy()
            np.minimum.at(label, a, least)
            np.minimum.at(label, b, least)
            label = label[label]
            if (label == before).all():
                break
    return label


def _edges(ids: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    moved = np.flatnonzero(label != np.arange(len(label)))
    return ids[moved], ids[label[moved]]


def _candidates(bounds: np.ndarray):
    """Per shard: prune the pairs of each bucket and report what connects the rest."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("bucket", "ascending"), ("left", "ascending"), ("right", "ascending")])
        ids = table["id"].to_numpy()
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(-1, VALUES)
        starts, sizes = _runs(*(table[c].to_numpy() for c in ("bucket", "left", "right")))
        left, right = [], []
        for a, b in _pairs(starts, sizes):
            matches = np.zeros(len(a), np.int64)
            for step, bound in enumerate(bounds):
                part = slice(step * STEP, (step + 1) * STEP)
                matches += (signatures[a, part] == signatures[b, part]).sum(axis=1)
                keep = matches >= bound
                a, b, matches = a[keep], b[keep], matches[keep]
                if not len(a):
                    break
            left.append(a)
            right.append(b)
        first, second = _edges(ids, _linked(len(ids), left, right))
        return pa.table({"a": pa.array(first, pa.int64()), "b": pa.array(second, pa.int64())})
    return run


def _sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["group"], batch["copies"],
                 pa.array([shingles(text, n).tobytes() for text in batch["text"].to_pylist()], pa.binary())],
                names=["id", "group", "copies", "grams"])
    return run


def _similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """A square matrix of which sets reach the threshold; exact, as products of 0-1 matrices."""
    lengths = np.array([len(s) for s in sets])
    values, columns = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), lengths)
    shared = np.bincount(columns, minlength=len(values)) > 1
    number = np.cumsum(shared) - 1
    kept = shared[columns]
    owners, columns = owners[kept], number[columns[kept]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    width = 4096
    for start in range(0, int(shared.sum()), width):
        low, high = np.searchsorted(columns, (start, start + width))
        present = np.zeros((len(sets), width), np.float32)
        present[owners[low:high], columns[low:high] - start] = 1
        common += present @ present.T
    union = lengths[:, None] + lengths[None, :] - common
    similar = common >= threshold * union - 1e-6
    np.fill_diagonal(similar, False)
    return similar


def _verify(threshold: float):
    """Per shard: exact links of each block pair, as a forest and as a number of linked documents."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("group", "ascending"), ("left", "ascending"), ("right", "ascending")])
        ids, copies, own = (table[c].to_numpy() for c in ("id", "copies", "own"))
        group, left, right = (table[c].to_numpy() for c in ("group", "left", "right"))
        label, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        for start, size in zip(*_runs(group, left, right)):
            if size < 2:
                continue
            part = slice(start, start + size)
            similar = _similar([np.frombuffer(g.as_py(), np.uint64) for g in table["grams"][start:start + size]], threshold)
            if left[start] != right[start]:  # pairs within a block are counted where it meets itself
                similar &= own[part, None] != own[None, part]
            links[part] = similar @ copies[part]
            a, b = np.nonzero(np.triu(similar))
            label[part] = start + _linked(size, [a], [b])
        parents = ids[label]
        return pa.table({"id": pa.array(ids, pa.int64()), "parent": pa.array(parents, pa.int64()),
                         "links": pa.array(links, pa.int64())})
    return run


def near_duplicates(docs: DataFrame, n: int = 5, threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """``doc_id, class_id, n_links`` for every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked if the Jaccard similarity of their sets of ``n`` consecutive lower-case
    words is at least ``threshold``.  ``class_id`` is the least id that a document is connected to and
    ``n_links`` the number of documents linked to it, copies included.  A text of fewer than ``n`` words
    is one n-gram.  Texts that are null or without words are linked to nothing and are their own class.
    Rows that share an id are compared each by its own text, and so are rows without an id; ``class_id``
    is null if no row of the class has an id.
    """
    text_hash = F.xxhash64("text").alias("text_hash")
    signed = stage(docs.select("doc_id", "text", text_hash).mapInArrow(
        _signatures(n), "doc_id long, text_hash long, content binary, signature binary"), "signatures")
    # Equal n-gram sets have equal signatures.  ``first`` names the row whose text stands for the class.
    classes = (signed.where(F.col("content").isNotNull()).groupBy("content", "signature")
               .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first"),
                    F.count(F.lit(1)).alias("copies")))
    members = stage(classes.select(F.monotonically_increasing_id().alias("id"), "content", "signature", "first.doc_id",
                                   "first.text_hash", "copies"), "text-classes")
    width = BAND * 2
    bands = members.select("id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(VALUES // BAND - 1)),
        lambda i: F.xxhash64(i, F.substring("signature", i * width + 1, F.lit(width))))).alias("_band", "bucket"))
    bands = bands.select("id", "bucket")
    crowded = bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    dealt = stage(_block_pairs(bands, "bucket", crowded, BLOCK), "buckets")
    signatures = members.select(F.col("id").alias("_id"), "signature")
    pruned = (dealt.join(signatures, F.col("id") == F.col("_id")).drop("_id")
              .withColumn("shard", _shard(dealt, "bucket", "left", "right"))
              .groupBy("shard").applyInArrow(_candidates(least_matches(threshold, tolerance)), "a long, b long"))
    groups = stage(connected_components(pruned), "candidate-groups")

    to_verify = (groups.select(F.col("node").alias("id"), F.col("component").alias("group"))
                 .join(members.select("id", "copies", F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash")), "id"))
    texts = docs.select("doc_id", "text", text_hash)
    sets = (texts.join(to_verify, (F.col("text_hash") == F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_doc")))
            .select("id", "group", "copies", "text")
            .mapInArrow(_sets(n), "id long, group long, copies long, grams binary").dropDuplicates(["id"]))
    blocks = stage(_block_pairs(sets, "group", groups.groupBy(F.col("component").alias("group"))
                                .agg(F.count(F.lit(1)).alias("n")), BLOCK // 2), "candidate-sets")
    verified = stage(blocks.withColumn("shard", _shard(blocks, "group", "left", "right"))
                     .groupBy("shard").applyInArrow(_verify(threshold), "id long, parent long, links long"), "links")
    joined = connected_components(verified.select(F.col("id").alias("a"), F.col("parent").alias("b")))
    links = verified.groupBy("id").agg(F.sum("links").alias("links"))
    grouped = (members.join(joined, F.col("id") == F.col("node"), "left")
               .select("id", "content", "doc_id", "copies", F.coalesce("component", "id").alias("component")))
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    described = (grouped.join(least, "component").join(links.withColumnRenamed("id", "_id"), F.col("id") == F.col("_id"), "left")
                 .select(F.col("content").alias("_content"), "class_id",
                         (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (signed.select("doc_id", "content").join(described, F.col("content") == F.col("_content"), "left")
            .select("doc_id", F.when(F.col("content").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))
