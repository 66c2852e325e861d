"""Remove text that an earlier document already holds, byte by byte.

A byte goes if a string of ``LENGTH`` bytes covers it that also starts in a document with a smaller id.
Texts are cut where the least hash of the grams within ``LENGTH`` bytes changes.  Equal strings have the
same least hash, so they always meet in one shard:

1. Exact copies of an earlier document are repeats from end to end and go no further.
2. Hashes that occur in one document only are sifted out, on the hashes alone.
3. The remaining pieces meet by hash.  Equal pieces are settled at once; the others are compared in a
   suffix array of their shard, sorted by the first ``LENGTH`` bytes.
4. Each document unites its repeats and keeps the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.llm.common import stage
from dwell.llm.words import mix

LENGTH = 50
GRAM = 20
#: Text handled by one task at a time, and hashes or piece bytes by one shard, on average.
BATCH_BYTES = 8_000_000
SHARD_BYTES = 16_000_000


def cut_by_hash(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with the same least gram hash: first start, last (exclusive) and hash.

    The strings of a run cover the bytes from its first start to ``LENGTH - 1`` past its last one.
    """
    if len(data) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    count = len(data) - GRAM + 1
    least = eight[:count] * np.uint64(0x9E3779B97F4A7C15)
    least ^= eight[8:8 + count] * np.uint64(0xC2B2AE3D27D4EB4F)
    least = mix(least + eight[GRAM - 8:GRAM - 8 + count])
    width, wanted = 1, LENGTH - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    return first, np.append(first[1:], len(least)), least[first]


def _hashes(shards: int):
    """Per batch of documents and shard: its hashes, and which of them several documents hold."""
    def run(texts: pa.Table, notes: pa.Table) -> pa.Table:
        per_text = [np.unique(cut_by_hash(data)[2]) for _, data in _own_texts(texts, notes)]
        values, counts = np.unique(np.concatenate([*per_text, np.empty(0, np.uint64)]), return_counts=True)
        shard = (values % np.uint64(shards)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        ends = np.cumsum(np.bincount(shard, minlength=shards))
        parts = [order[end - size:end] for end, size in zip(ends, np.diff(ends, prepend=0))]
        return pa.table({"shard": pa.array(range(shards), pa.int64()),
                         "batch": pa.array([_batch(texts, notes)] * shards, pa.int64()),
                         "hashes": pa.array([values[p].tobytes() for p in parts], pa.binary()),
                         "several": pa.array([(counts[p] > 1).tobytes() for p in parts], pa.binary())})
    return run


def _batch(*tables: pa.Table) -> int:
    return next(t["batch"][0].as_py() for t in tables if t.num_rows)


def _copies(notes: pa.Table) -> set[tuple[int, str]]:
    """The documents of a batch whose text an earlier one has, with the checksum of that text."""
    return {(c["doc_id"], c["content"]) for copies in notes["copies"].to_pylist() for c in copies or ()}


def _own_texts(texts: pa.Table, notes: pa.Table) -> Iterator[tuple[int, bytes]]:
    """The documents of a batch that can hold new strings, by id."""
    copies = _copies(notes)
    ids = {doc for doc, _ in copies}
    known = ((doc, i) for i, doc in enumerate(texts["doc_id"].to_pylist()) if doc is not None)
    for doc, i in sorted(known):
        data = texts["text"][i].as_py()
        if len(data) >= LENGTH and not (doc in ids and (doc, hashlib.sha256(data).hexdigest()) in copies):
            yield doc, data


def _repeated(table: pa.Table) -> pa.Table:
    """Within a shard: per batch the hashes that more than one document holds."""
    parts = [np.frombuffer(h.as_py(), np.uint64) for h in table["hashes"]]
    several = np.frombuffer(b"".join(table["several"].to_pylist()), bool)
    values, which, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    shared = counts > 1
    shared[which[several]] = True
    kept, found, at = shared[which], [], 0
    for part in parts:
        found.append(part[kept[at:at + len(part)]].tobytes())
        at += len(part)
    return pa.table({"batch": table["batch"], "hashes": pa.array(found, pa.binary())})


def _pieces(shards: int):
    """Per batch: the pieces with repeated hashes, packed by shard.

    Pieces that several documents of the batch hold are sent once, for the first; in the others they are
    repeats already and need no comparing: they go to a shard below 0, one for each batch.
    """
    def run(texts: pa.Table, notes: pa.Table) -> pa.Table:
        batch = _batch(texts, notes)
        wanted = np.sort(np.concatenate([np.frombuffer(h.as_py() or b"", np.uint64) for h in notes["hashes"]] or [np.empty(0, np.uint64)]))
        packed: dict[int, list[tuple[int, int, int, int, bytes]]] = {}
        seen: dict[tuple[int, bytes], int] = {}
        for doc, data in _own_texts(texts, notes):
            first, last, values = cut_by_hash(data)
            if not len(first) or not len(wanted):
                continue
            at = np.minimum(np.searchsorted(wanted, values), len(wanted) - 1)
            hit = wanted[at] == values
            for start, end, value in zip(first[hit].tolist(), last[hit].tolist(), values[hit].tolist()):
                piece = data[start:end + LENGTH - 1]
                holder = seen.setdefault((value, piece), doc)
                if holder < doc:
                    packed.setdefault(-1 - batch, []).append((doc, start, len(piece), 0, b""))
                else:
                    packed.setdefault(value % shards, []).append((doc, start, len(piece), value, piece))
        rows = [(shard, batch, *(np.array([p[i] for p in pieces], kind).tobytes() for i, kind in
                          enumerate((np.int64, np.int64, np.int64, np.uint64))), b"".join(p[4] for p in pieces))
                for shard, pieces in packed.items()]
        kinds = (pa.int64(), pa.int64(), *[pa.binary()] * 5)
        return pa.table({name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(
            zip(("shard", "batch", "docs", "starts", "lengths", "hashes", "text"), kinds))})
    return run


def order_by_prefix(text: np.ndarray, length: int) -> np.ndarray:
    """For each place the rank of the ``length`` bytes from there on; equal strings have equal ranks.

    Ranks of doubled length come from pairs of ranks, as in suffix sorting, and stop at ``length``.
    Places nearer to the end than ``length`` rank as if zeros followed.
    """
    padded = np.concatenate([text, np.zeros(length, np.uint8)])
    width = 8
    rank = np.unique(np.ndarray(len(text), ">u8", padded.tobytes(), strides=(1,)).astype(np.uint64), return_inverse=True)[1]
    while width < length:
        step = min(width, length - width)
        after = np.zeros_like(rank)
        after[:-step] = rank[step:]
        rank = np.unique(rank * (int(rank.max()) + 1) + after, return_inverse=True)[1]
        width += step
    return rank


def repeated_starts(pieces: list[bytes], docs: np.ndarray) -> list[np.ndarray]:
    """For each piece: which of its strings also start in a piece of a smaller document."""
    lengths = np.array([len(p) for p in pieces])
    rank = order_by_prefix(np.frombuffer(b"".join(pieces), np.uint8), LENGTH)
    owner = np.repeat(np.arange(len(pieces)), lengths)
    ends = np.cumsum(lengths)
    whole = np.arange(len(rank)) + LENGTH <= ends[owner]
    least = np.full(int(rank.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, rank[whole], docs[owner[whole]])
    marked = whole & (least[rank] < docs[owner])
    return np.split(marked, ends[:-1])


def _compare(table: pa.Table) -> pa.Table:
    """Within a shard: what earlier documents hold of the pieces, packed by batch as it came."""
    docs, starts, lengths, hashes = (np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in (
        ("docs", np.int64), ("starts", np.int64), ("lengths", np.int64), ("hashes", np.uint64)))
    source = np.repeat(np.arange(table.num_rows), [len(d.as_py()) // 8 for d in table["docs"]])
    if table["shard"][0].as_py() < 0:  # settled within the batch
        return _by_batch(table, source, docs, starts, starts + lengths)
    blob, ends = b"".join(table["text"].to_pylist()), np.cumsum(lengths)
    contents = np.fromiter((xxhash.xxh3_64_intdigest(blob[e - n:e]) for e, n in zip(ends.tolist(), lengths.tolist())),
                           np.uint64, len(ends))
    order = np.lexsort((docs, contents, hashes))
    new_hash = np.concatenate(([True], np.diff(hashes[order]) != 0))
    new_piece = new_hash | np.concatenate(([True], np.diff(contents[order]) != 0))
    piece = np.cumsum(new_piece) - 1
    first = order[new_piece]
    later = docs[order] > docs[first[piece]]
    whole = order[later]
    found = [(source[whole], docs[whole], starts[whole], (starts + lengths)[whole])]
    # A hash with one content is settled; where contents differ, their strings are compared.
    group = np.cumsum(new_hash)[new_piece]
    differ = np.flatnonzero(np.bincount(group)[group] > 1)
    if len(differ):
        marks = repeated_starts([blob[ends[i] - lengths[i]:ends[i]] for i in first[differ]], docs[first[differ]])
        by_piece = {p: mark for p, mark in zip(differ.tolist(), marks) if mark.any()}
        for row in np.flatnonzero(~later & np.isin(piece, list(by_piece))):
            edges = np.diff(np.concatenate(([0], by_piece[piece[row]].astype(np.int8), [0])))
            begin, end = np.flatnonzero(edges > 0), np.flatnonzero(edges < 0)
            i = order[row]
            found.append((np.full(len(begin), source[i]), np.full(len(begin), docs[i]), starts[i] + begin,
                          starts[i] + end + LENGTH - 1))
    return _by_batch(table, *(np.concatenate(c) for c in zip(*found)))


def _by_batch(table: pa.Table, source: np.ndarray, *spans: np.ndarray) -> pa.Table:
    """One row per row of ``table``: the documents, starts and ends of its spans."""
    order = np.argsort(source, kind="stable")
    packed = np.column_stack(spans).astype(np.int64)[order]
    parts = np.split(packed, np.searchsorted(source[order], np.arange(1, table.num_rows)))
    return pa.table({"batch": table["batch"], "spans": pa.array([p.tobytes() for p in parts], pa.binary())})


def unite(spans: np.ndarray) -> np.ndarray:
    """Spans by start, with those that touch or overlap joined."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.concatenate(([True], spans[1:, 0] > reach[:-1]))
    return np.column_stack((spans[new, 0], reach[np.append(np.flatnonzero(new)[1:] - 1, len(spans) - 1)]))


def _keep_rest(texts: pa.Table, notes: pa.Table) -> pa.Table:
    """Per document of a batch what is left after its repeats are united and cut out."""
    copies = _copies(notes)
    copied = {doc for doc, _ in copies}
    spans = np.concatenate([np.frombuffer(s.as_py() or b"", np.int64).reshape(-1, 3) for s in notes["spans"]]
                           or [np.empty((0, 3), np.int64)])
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    rows = []
    for doc, text in zip(texts["doc_id"].to_pylist(), texts["text"]):
        data, own = text.as_py(), np.empty((0, 2), np.int64)
        if doc in copied and (doc, hashlib.sha256(data).hexdigest()) in copies:
            own = np.array([[0, len(data)]])
        elif doc is not None:
            low, high = np.searchsorted(spans[:, 0], (doc, doc + 1))
            own = unite(spans[low:high, 1:]) if high > low else own
        kept, at = [], 0
        for start, end in own.tolist():
            kept.append(data[at:start])
            at = end
        rest = b"".join([*kept, data[at:]])
        rows.append((doc, len(data), len(data) - len(rest), len(own), hashlib.sha256(rest).hexdigest(), rest))
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
    names = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")
    return pa.table({name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(zip(names, kinds))})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    ``kept`` holds the remaining bytes, ``n_spans`` counts the removed runs.  Repeats are judged on the
    whole texts, not on what is left of them, and never run across documents.  A null text is empty.
    Rows that share an id are one document, whose strings never repeat each other; rows without an id
    come first of all, keep their text and have nothing removed.
    """
    texts = docs.select("doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))
    signed = stage(texts.select("doc_id", F.sha2("text", 256).alias("content"), F.length("text").alias("n"))
                   .where(f"doc_id IS NOT NULL AND n >= {LENGTH}"), "text-contents")
    total = signed.agg(F.sum("n")).first()[0] or 0
    batches, shards = max(1, -(-total // BATCH_BYTES)), max(1, -(-total // SHARD_BYTES))
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("batch")
    firsts = signed.groupBy(F.col("content").alias("_content")).agg(F.min("doc_id").alias("_first"))
    copies = stage(signed.join(firsts, (F.col("content") == F.col("_content")) & (F.col("doc_id") > F.col("_first")))
                   .groupBy(batch).agg(F.collect_set(F.struct("doc_id", "content")).alias("copies")), "copies")

    dealt = texts.select(batch, "doc_id", "text").groupBy("batch")
    hashes = dealt.cogroup(copies.groupBy("batch")).applyInArrow(
        _hashes(shards), "shard long, batch long, hashes binary, several binary")
    repeated = stage(hashes.groupBy("shard").applyInArrow(_repeated, "batch long, hashes binary"), "repeated-hashes")
    pieces = dealt.cogroup(repeated.unionByName(copies, allowMissingColumns=True).groupBy("batch")).applyInArrow(
        _pieces(shards), "shard long, batch long, docs binary, starts binary, lengths binary, hashes binary, text binary")
    spans = stage(pieces.groupBy("shard").applyInArrow(_compare, "batch long, spans binary"), "repeats")
    return dealt.cogroup(spans.unionByName(copies, allowMissingColumns=True).groupBy("batch")).applyInArrow(
        _keep_rest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
