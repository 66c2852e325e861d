"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Two fingerprints within the radius have a value halfway between them.  So every distinct fingerprint
emits all values within half the radius of it, fingerprints meet on equal values, and what meets is
verified.  No value can be shared by more fingerprints than lie around it, so no group grows with the
data, however many documents are alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwell.llm.common import small_slices, stage
from dwell.llm.components import connected_components

BITS = 64
#: Shingles whose bits are counted at a time.
_AT_A_TIME = 8192


def fingerprint(text: bytes, width: int = 3) -> int:
    """The SimHash of a text: a bit is set if it is set in over half of the shingles' hashes.

    A shingle is ``width`` words between white space, with the letters A to Z in lower case, and counts
    as often as it occurs.  Fewer words are one shingle; a text without words has the fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spaced, last = b" ".join(words), min(width, len(words)) - 1
    places = list(zip(starts[:len(words) - last].tolist(), ends[last:].tolist()))
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, len(places), _AT_A_TIME):
        hashes = [xxhash.xxh64_intdigest(spaced[a:b], 42) for a, b in places[at:at + _AT_A_TIME]]
        octets = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(places)).tobytes(), "big")


def _fingerprints(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            prints = np.array([fingerprint(text, width) for text in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], names=["doc_id", "print"])
    return run


def flips(most: int) -> list[int]:
    """Every 64-bit number with at most ``most`` bits set, as signed numbers."""
    masks = [sum(1 << bit for bit in bits) for n in range(most + 1) for bits in combinations(range(BITS), n)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def _differing_bits(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """``a, b`` that connect all distinct ``print`` values at most ``radius`` bits apart.

    Fingerprints that meet on a value are each paired with the least one of them instead of with each
    other, which connects the same ones: all lie within half the radius of the value.  An odd radius has
    a smaller and a larger half; the least is then taken from within the smaller one.
    """
    print_, value = F.col("print"), F.col("value")
    masks = F.array(*[F.lit(mask).cast("long") for mask in flips(radius - radius // 2)])
    met = prints.select(print_, F.explode(F.transform(masks, lambda mask: print_.bitwiseXOR(mask))).alias("value"))
    near = F.when(_differing_bits(print_, value) <= radius // 2, print_)
    pairs = met.select(print_.alias("a"), F.min(near).over(Window.partitionBy("value")).alias("b")).where("a != b")
    return pairs.distinct().where(_differing_bits(F.col("a"), F.col("b")) <= radius)


def simhash_duplicates(docs: DataFrame, radius: int = 2, width: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents whose fingerprints (16 hexadecimal digits) differ in at most ``radius`` bits are linked;
    ``component_id`` is the least id that a document reaches over links, itself included.  Null, empty
    and blank texts have the fingerprint 0 and are linked like any other.  Rows without an id join in,
    but their id names no component: it is null where no row has one.
    """
    texts = docs.select("doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = stage(texts.mapInArrow(_fingerprints(width), f"doc_id {id_type}, print long"), "fingerprints")
    distinct = stage(signed.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    joined = connected_components(fingerprint_links(distinct.select("print"), radius))
    grouped = distinct.join(joined, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(least, "component").select(F.col("print").alias("_print"), "component_id")
    return signed.join(named, F.col("print") == F.col("_print")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
