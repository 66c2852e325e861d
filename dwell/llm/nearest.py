"""Approximate nearest neighbours by learned partitions.

A bounded sample gives a neighbour graph, which is cut into balanced parts.  A small classifier learns
in which part a vector's neighbours lie.  It assigns every vector to one part and routes a query to its
most probable parts, where the inner products are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwell.llm.common import stage


@dataclass(frozen=True)
class Router:
    """A softmax classifier over the parts, and how many parts a query needs."""

    weights: np.ndarray
    probes: int

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector all parts, the most probable first."""
        return np.argsort(-_scores(vectors, self.weights), axis=1, kind="stable")


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _scores(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return _unit(vectors) @ weights[:-1] + weights[-1]


def neighbour_lists(queries: np.ndarray, vectors: np.ndarray, k: int, skip: np.ndarray) -> np.ndarray:
    """The ``k`` largest inner products of each query; ``skip`` is its own place among the vectors."""
    lists = []
    for start in range(0, len(queries), 512):
        products = queries[start:start + 512] @ vectors.T
        products[np.arange(len(products)), skip[start:start + 512]] = -np.inf
        lists.append(np.argpartition(-products, min(k, len(vectors) - 1) - 1, axis=1)[:, :k])
    return np.concatenate(lists)


def balanced_parts(graph: np.ndarray, parts: int, rounds: int = 30, slack: float = 1.1, seed: int = 7) -> np.ndarray:
    """Cut a graph, given as neighbours per node, into parts of at most ``slack`` times their mean size.

    Parts grow from seeds and are then refined: each node moves to the part that holds most of its
    neighbours while there is room, the most eager nodes first.
    """
    n, rng = len(graph), np.random.default_rng(seed)
    room = int(np.ceil(n / parts * slack))
    source, target = np.repeat(np.arange(n), graph.shape[1]), graph.ravel()
    part = np.full(n, -1)
    part[rng.choice(n, parts, replace=False)] = np.arange(parts)
    for _ in range(rounds):
        votes = np.zeros((n, parts), np.float32)
        for a, b in ((source, target), (target, source)):
            known = part[b] >= 0
            np.add.at(votes, (a[known], part[b[known]]), 1)
        votes += rng.random(votes.shape, np.float32) * 0.1
        size, new = np.zeros(parts, np.int64), np.full(n, -1)
        wishes = np.argsort(-votes, axis=1)
        for node in np.argsort(-votes.max(axis=1)):
            if votes[node].max() < 1:
                continue
            for wish in wishes[node]:
                if size[wish] < room:
                    new[node] = wish
                    size[wish] += 1
                    break
        if (new == part).all():
            break
        part = new
    lost = np.flatnonzero(part < 0)
    part[lost] = rng.integers(0, parts, len(lost))
    return part


def train_router(sample: np.ndarray, parts: int, recall: float, k: int = 20, steps: int = 400) -> Router:
    """Cut the sample's neighbour graph, fit the classifier and find the number of probes for ``recall``."""
    if parts < 2:
        return Router(np.zeros((sample.shape[1] + 1, 1)), 1)
    lists = neighbour_lists(sample, sample, k, np.arange(len(sample)))
    part = balanced_parts(lists[:, :10], parts)
    wanted = np.zeros((len(sample), parts))
    np.add.at(wanted, (np.arange(len(sample))[:, None], part[lists]), 1 / lists.shape[1])
    wanted[np.arange(len(sample)), part] += 1
    wanted /= wanted.sum(axis=1, keepdims=True)
    inputs = np.hstack([_unit(sample), np.ones((len(sample), 1))])
    weights, momentum, scale = np.zeros((inputs.shape[1], parts)), 0.0, 0.0
    for step in range(1, steps + 1):  # Adam on all of the sample at once
        scores = inputs @ weights
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        gradient = inputs.T @ (chance / chance.sum(axis=1, keepdims=True) - wanted) / len(sample)
        momentum, scale = 0.9 * momentum + 0.1 * gradient, 0.999 * scale + 0.001 * gradient**2
        weights -= 0.1 * momentum / (1 - 0.9**step) / (np.sqrt(scale / (1 - 0.999**step)) + 1e-8)
    ranked = Router(weights, 1).ranked(sample)
    place = np.argsort(ranked, axis=1)  # how early a query visits each part
    visited = np.take_along_axis(place, ranked[:, 0][lists], axis=1)
    reached = np.cumsum(np.bincount(visited.ravel(), minlength=parts)) / visited.size
    return Router(weights, int(np.searchsorted(reached, recall) + 1))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` (doubles) without vectors that are null, zero or hold a null or non-finite number."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select("vec_id", values.alias("embedding"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)))


def _search(k: int):
    """Within a cell: the ``k`` best of its vectors for each of its queries."""
    def run(table: pa.Table) -> pa.Table:
        asks = np.array(table["asks"].to_pylist(), bool)
        ids = table["vec_id"].to_numpy()
        vectors = np.frombuffer(b"".join(table["vector"].to_pylist()), np.float64).reshape(len(ids), -1)
        queries, query_ids = vectors[asks], ids[asks]
        order = np.flatnonzero(~asks)[np.argsort(ids[~asks], kind="stable")]
        found: list[tuple[int, list[dict]]] = []
        if len(queries) and len(order):
            # Equal vectors are one candidate with a list of ids, so ties stay cheap.
            raw = np.ascontiguousarray(vectors[order]).view(f"V{vectors.shape[1] * 8}").ravel()
            _, first, which = np.unique(raw, return_index=True, return_inverse=True)
            distinct, by_vector = vectors[order][first], np.argsort(which, kind="stable")
            ends = np.cumsum(np.bincount(which))
            starts = ends - np.bincount(which)
            for number in range(len(queries)):
                if number % 256 == 0:
                    products = queries[number:number + 256] @ distinct.T
                near = products[number % 256]
                if len(near) > k + 1:  # one more, as the query itself may be among them
                    least = np.partition(near, len(near) - k - 1)[len(near) - k - 1]
                    near = np.flatnonzero(near >= least - 1e-9 * max(1.0, abs(least)))
                else:
                    near = np.arange(len(near))
                # Summed from first to last, so that equal vectors get equal scores anywhere.
                exact = np.cumsum(distinct[near] * queries[number], axis=1)[:, -1]
                rows = [by_vector[starts[v]:ends[v]][:k + 1] for v in near]
                scores = np.repeat(exact, [len(r) for r in rows])
                theirs = ids[order[np.concatenate(rows)]]
                own = theirs == query_ids[number]
                scores, theirs = scores[~own], theirs[~own]
                best = np.lexsort((theirs, -scores))[:k]
                found.append((query_ids[number], [{"far": -s, "vec_id": v} for s, v in zip(
                    scores[best].tolist(), theirs[best].tolist())]))
        near_type = pa.list_(pa.struct([("far", pa.float64()), ("vec_id", pa.int64())]))
        return pa.table({"query_id": pa.array([f[0] for f in found], pa.int64()),
                         "part": pa.array([table["part"][0].as_py()] * len(found), pa.int32()),
                         "near": pa.array([f[1] for f in found], near_type)})
    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, *, k: int = 20, recall: float = 0.97,
                       sample_size: int = 8_000, part_sample: int = 200, cell_vectors: int = 20_000,
                       cell_queries: int = 4_000) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` largest inner products found.

    Both tables have ``vec_id`` and ``embedding``.  Ties go to the smaller id and a query does not find
    its own id.  Unusable vectors take no part (``usable_vectors``), nor do those of another length than
    most.  The index is fitted on at most ``sample_size`` vectors, the first in hash order, and has a part
    for every ``part_sample`` of them; every vector is then assigned.  Queries visit enough parts for the wanted ``recall`` on the sample, and always
    enough to have ``k`` candidates.  Large parts are searched in cells, so a part may have any size.
    """
    spark = vectors.sparkSession
    usable, asking = usable_vectors(vectors), usable_vectors(queries)
    lengths = usable.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return spark.createDataFrame([], schema)
    dimensions = lengths["d"]
    usable, asking = (x.where(F.size("embedding") == dimensions) for x in (usable, asking))
    rows = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_size).select("embedding").toArrow()
    sample = rows["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
    parts = max(1, len(sample) // part_sample)
    shared = spark.sparkContext.broadcast(router := train_router(sample, parts, recall, k))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["embedding"].flatten().to_numpy().reshape(-1, dimensions)
            ranked = shared.value.ranked(values).astype(np.int32) if len(values) else np.empty((0, parts), np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array([v.tobytes() for v in values], pa.binary()),
                 pa.array(list(ranked), pa.list_(pa.int32()))], names=["vec_id", "vector", "ranked"])

    kind = "vec_id long, vector binary, ranked array<int>"
    placed = stage(usable.mapInArrow(assign, kind).select("vec_id", "vector", F.col("ranked")[0].alias("part")), "vectors")
    asked = stage(asking.mapInArrow(assign, kind), "queries")
    sizes = dict(placed.groupBy("part").count().collect())  # one row per part
    smallest = np.cumsum(sorted(sizes.get(p, 0) for p in range(parts)))
    probes = min(parts, max(router.probes, int(np.searchsorted(smallest, k + 1)) + 1))
    routed = asked.select("vec_id", "vector", F.explode(F.slice("ranked", 1, probes)).alias("part"))
    visits = dict(routed.groupBy("part").count().collect())

    def cells(counts: dict[int, int], most: int) -> Column:
        """Into how many blocks a part's rows are dealt."""
        return F.element_at(F.array(*[F.lit(max(1, -(-counts.get(p, 0) // most))) for p in range(parts)]), F.col("part") + 1)

    # A part's vectors meet its own visitors only, each pair of blocks in one cell.
    blocks, query_blocks = cells(sizes, cell_vectors), cells(visits, cell_queries)

    def dealt(rows: DataFrame, asks: bool, own: str, own_blocks: Column, other: str, other_blocks: Column) -> DataFrame:
        return rows.select("vec_id", "vector", F.lit(asks).alias("asks"), "part",
                           F.pmod(F.xxhash64("vec_id"), own_blocks).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), other_blocks - 1)).alias(other))

    candidates = dealt(placed.where(F.col("part").isin(*visits)), False, "block", blocks, "query_block", query_blocks)
    routed = dealt(routed, True, "query_block", query_blocks, "block", blocks)
    found = (candidates.unionByName(routed).groupBy("part", "block", "query_block")
             .applyInArrow(_search(k), "query_id long, part int, near array<struct<far:double,vec_id:long>>"))

    def best(lists: DataFrame, *key: str) -> DataFrame:
        """Merge the lists of a key; negative scores sort the best first and ties by id."""
        merged = F.array_sort(F.array_distinct(F.flatten(F.collect_list("near"))))
        return lists.groupBy(*key).agg(F.slice(merged, 1, k).alias("near"))

    # First within each part, then over the parts, so lists stay short.
    return (best(best(found, "query_id", "part"), "query_id").select("query_id", F.posexplode("near").alias("_at", "_near"))
            .select("query_id", (F.col("_at") + 1).alias("rank"), F.col("_near.vec_id").alias("vec_id"),
                    (-F.col("_near.far")).alias("score")))
