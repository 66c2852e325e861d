"""Match the tokens of two tokenizers on the same text.

Both token sequences are laid out as byte ranges.  All ranges are sorted by start, and a running maximum
of their ends shows where none reaches across: there a group of matching tokens ends.  Within a group,
tokens of the two sides are linked if their ranges overlap.

How well a link fits is judged by the number of documents that hold it.  Documents are handled in blocks:
each block asks once for the counts of the token pairs it holds, so neither a frequent pair nor the table
of all pairs ever has to fit in one task.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwell.llm.common import stage

#: Bytes of text whose tokens are matched at a time; a longer text is matched by itself.
TEXT_BYTES = 500_000
#: Links in a block of documents; a document with more is a block by itself.
BLOCK_LINKS = 1_000_000
#: How byte-level vocabularies cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Tokens:
    """A tokenizer: how it encodes a text, and the bytes of each id."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], entries: list[bytes]):
        self.encode, self._entries = encode, entries
        self._lengths = np.array([len(entry) for entry in entries])

    def spell(self, ids: list[int]) -> bytes:
        return b"".join(map(self._entries.__getitem__, ids))

    def ends(self, ids: np.ndarray) -> np.ndarray:
        return np.cumsum(self._lengths[ids])


@lru_cache(maxsize=2)
def byte_level_tokens(vocabulary: bytes) -> Tokens:
    """A byte-level BPE from its JSON file.  Ids above 255 are in merge order, so they serve as ranks."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    described = json.loads(vocabulary)
    special = {token["content"] for token in described["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in described["model"]["vocab"].items() if token not in special}
    entries = [b""] * (max(ranks.values()) + 1)
    for entry, i in ranks.items():
        entries[i] = entry
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return Tokens(lambda texts: [encoding.encode_ordinary(" " + text) for text in texts], entries)


@lru_cache(maxsize=2)
def piece_tokens(model: bytes) -> Tokens:
    """A sentence-piece model with byte fallback; it puts a space before each text by itself."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    entries = [bytes([int(piece[1:-1], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()
               for i, piece in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))]
    return Tokens(lambda texts: pieces.encode(texts, num_threads=1), entries)


def group_numbers(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group of each range; a group ends where no range reaches across."""
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    new = np.zeros(len(order), np.int64)
    new[1:] = starts[order][1:] >= reach[:-1]
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(new)
    return groups


def overlaps(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a range of ``a`` and one of ``b`` (starts, ends; each side in order) that overlap."""
    first = np.searchsorted(b[1], a[0], "right")
    counts = np.searchsorted(b[0], a[1], "left") - first
    left = np.repeat(np.arange(len(counts)), counts)
    return left, np.arange(len(left)) + np.repeat(first - np.cumsum(counts) + counts, counts)


def _written(ids: tuple[np.ndarray, np.ndarray], groups: tuple[np.ndarray, np.ndarray]) -> tuple[list[str], np.ndarray]:
    """Ids with the separator after each, in the order they are written, and the group of each."""
    per_group = [np.bincount(g, minlength=int(groups[0][-1]) + 1) for g in groups]
    place_a = np.arange(len(ids[0])) + (np.cumsum(per_group[1]) - per_group[1])[groups[0]]
    place_b = np.arange(len(ids[1])) + np.cumsum(per_group[0])[groups[1]]
    order = np.empty(len(place_a) + len(place_b), np.int64)
    order[place_a], order[place_b] = np.arange(len(place_a)), len(place_a) + np.arange(len(place_b))
    group, side = np.concatenate(groups)[order], order >= len(place_a)
    after = np.where(group[1:] != group[:-1], 2, np.where(side[1:] != side[:-1], 1, 0))
    numbers, which = np.unique(np.concatenate(ids)[order] * 3 + np.append(after, 2), return_inverse=True)
    texts = [f"{number // 3}{',|;'[number % 3]}" for number in numbers.tolist()]
    return list(map(texts.__getitem__, which.tolist())), group


def _matched(texts: list[str | None], first: Tokens, second: Tokens) -> list[tuple]:
    """Per text: tokens of each side, groups, links, the groups written out, distinct links and their numbers."""
    nothing = (0, 0, 0, 0, "", [], [])
    rows, used, ids = [nothing] * len(texts), [], ([], [])
    filled = [i for i, text in enumerate(texts) if text]
    for i, a, b in zip(filled, *(side.encode([texts[i] for i in filled]) for side in (first, second))):
        spaced = b" " + texts[i].encode()
        if first.spell(a) == spaced == second.spell(b):
            used.append(i)
            ids[0].append(a)
            ids[1].append(b)
    if not used:
        return rows
    # The texts are laid end to end: no range reaches from one into the next.
    flat = [np.fromiter(chain.from_iterable(side), np.int64) for side in ids]
    ends = [side.ends(numbers) for side, numbers in zip((first, second), flat)]
    ranges = [(np.concatenate(([0], e[:-1])), e) for e in ends]
    groups = group_numbers(*(np.concatenate(both) for both in zip(*ranges)))
    groups = groups[:len(flat[0])], groups[len(flat[0]):]
    left, right = overlaps(*ranges)
    bounds = [np.cumsum([0, *map(len, side)]) for side in ids]
    written, group = _written(tuple(flat), groups)
    pairs, text_of = flat[0][left] << 32 | flat[1][right], np.searchsorted(bounds[0], left, "right") - 1
    link_bounds = np.searchsorted(text_of, np.arange(len(used) + 1))
    for k, i in enumerate(used):
        token, link = (slice(b[k], b[k + 1]) for b in (bounds[0] + bounds[1], link_bounds))
        links, times = np.unique(pairs[link], return_counts=True)
        rows[i] = (len(ids[0][k]), len(ids[1][k]), int(group[token.stop - 1] - group[token.start]) + 1,
                   link.stop - link.start, "".join(written[token])[:-1], links, times)
    return rows


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups, links, times`` for every row of ``docs`` (``doc_id``, ``text``).

    Side a is a byte-level BPE (the path of its JSON file), side b a sentence-piece model; both see the
    text after one space, without special tokens.  ``groups`` lists the ids of each group of matching
    tokens as ``a1,a2|b1;a3|b2,b3``.  ``links`` has each distinct pair of overlapping tokens once, as the
    a id times 2^32 plus the b id, and ``times`` how often it occurs in the text.

    Null and empty texts have no tokens, and neither have texts that one side can't spell exactly.
    """
    files = []
    for path in (byte_vocabulary, piece_model):
        with open(path, "rb") as file:
            files.append(file.read())
    files = docs.sparkSession.sparkContext.broadcast(tuple(files))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = byte_level_tokens(files.value[0]), piece_tokens(files.value[1])
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
            start = 0
            while start < batch.num_rows:
                done = sizes[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(sizes, done + TEXT_BYTES, "right")))
                part = batch.slice(start, stop - start)
                columns = zip(*_matched(part["text"].to_pylist(), first, second))
                kinds = [pa.int64()] * 4 + [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *(pa.array(values, kind) for values, kind in zip(columns, kinds))],
                    names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "times"])
                start = stop

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups string, "
             "links array<long>, times array<long>")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the documents' links within blocks; the first row of a block lists its distinct links."""
    task, number = TaskContext.get().partitionId(), 0

    def packed(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        links = table["links"].combine_chunks()
        values, which = np.unique(links.flatten().to_numpy(), return_inverse=True)
        holders = np.bincount(which, minlength=len(values))
        places = pa.ListArray.from_arrays(_offsets(links), pa.array(which.astype(np.int32)))
        once = [None] * (len(links) - 1)
        times = table["times"]
        table = table.drop_columns(["links", "times"]).append_column("times", times).append_column("places", places)
        for name, column in (("pairs", values), ("holders", holders)):
            table = table.append_column(name, pa.array([column, *once], pa.list_(pa.int64())))
        return table.append_column("block", pa.array(np.full(len(links), task << 32 | number))).combine_chunks().to_batches()[0]

    waiting, held = [], 0
    for batch in batches:
        sizes = np.cumsum(pc.list_value_length(batch["links"]).to_numpy())
        start = 0
        while start < batch.num_rows:
            done = int(sizes[start - 1]) if start else 0
            stop = int(np.searchsorted(sizes, done + BLOCK_LINKS - held, "right"))
            if stop == start and not waiting:
                stop += 1
            if stop > start:
                waiting.append(batch.slice(start, stop - start))
                held += int(sizes[stop - 1]) - done
                start = stop
            if start < batch.num_rows:
                yield packed(waiting)
                waiting, held, number = [], 0, number + 1
    if waiting:
        yield packed(waiting)


def _offsets(lists: pa.ListArray) -> pa.Array:
    return pa.array(np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy()))).astype(np.int32))


def _judged(docs: pa.Table, asked: pa.Table) -> pa.Table:
    """Within a block: the counts of each document's links."""
    documents, best = (np.zeros(asked.num_rows, np.int64) for _ in range(2))
    places = asked["place"].to_numpy()
    documents[places], best[places] = asked["documents"].to_numpy(), asked["best"].to_numpy()
    lists = docs["places"].combine_chunks()
    ends, which = _offsets(lists).to_numpy(), lists.flatten().to_numpy()
    times = docs["times"].combine_chunks().flatten().to_numpy()
    for name, of_link in (("n_best", best), ("count_sum", documents)):
        total = np.concatenate(([0], np.cumsum(of_link[which] * times)))
        docs = docs.append_column(name, pa.array(total[ends[1:]] - total[ends[:-1]]))
    return docs.drop_columns(["places", "times", "block"])


def judge_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` (with ``links`` and ``times`` of ``align_tokens``) with ``n_best`` and ``count_sum`` instead.

    The count of a link is the number of rows that hold it.  ``count_sum`` adds up the counts of a
    document's links, and ``n_best`` is how many of them have the highest count of all links of their
    a id, ties included.  Both are 0 without links.
    """
    kept = [field for field in aligned.schema.fields if field.name not in ("links", "times")]
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept)
    blocks = stage(aligned.mapInArrow(
        _blocks, f"{columns}, times array<long>, places array<int>, pairs array<long>, holders array<long>, block long"), "aligned")
    held = (blocks.where(F.col("pairs").isNotNull())
            .select("block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "of"))
            .select("block", "place", F.col("of.pairs").alias("pair"), F.col("of.holders").alias("holders")))
    counts = held.groupBy("pair").agg(F.sum("holders").alias("documents"))
    highest = F.max("documents").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = counts.select(F.col("pair").alias("_pair"), "documents", (F.col("documents") == highest).cast("long").alias("best"))
    asked = held.join(counts, F.col("pair") == F.col("_pair")).select(F.col("block").alias("asking"), "place", "documents", "best")
    return (blocks.drop("pairs", "holders").groupBy("block").cogroup(asked.groupBy("asking"))
            .applyInArrow(_judged, f"{columns}, n_best long, count_sum long"))
