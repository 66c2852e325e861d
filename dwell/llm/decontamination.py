"""Find benchmark passages in documents, also with small edits.

By the pigeonhole principle, a passage with at most ``k`` edits that is cut into ``k + 1`` pieces keeps
at least one piece intact.  One pass over each text finds exact pieces; around every hit, Myers'
bit-parallel algorithm computes the edit distance of the whole passage.  Short passages, which a few
edits would turn into others, must stand unchanged and as whole words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.llm.common import small_slices, stage

_WORD = re.compile(r"\w+")
#: Shorter passages (in normalised characters) are only found unchanged.
SHORT = 32
#: Thai to Myanmar and Khmer, kana and ideographs: written without blanks, so words may end anywhere.
_UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def normalise(text: str | None) -> str:
    """Lower-case words joined by single blanks; case, punctuation and line breaks don't count."""
    return " ".join(_WORD.findall((text or "").lower()))


def cut(passage: str, errors: int) -> list[tuple[int, str]]:
    """``errors + 1`` pieces of nearly equal length with their offsets."""
    bounds = [len(passage) * i // (errors + 1) for i in range(errors + 2)]
    return [(start, passage[start:end]) for start, end in zip(bounds, bounds[1:])]


def myers_distance(passage: str, text: str, places: dict[str, int] | None = None) -> int:
    """The least edit distance between ``passage`` and any part of ``text``."""
    if places is None:
        places = char_places(passage)
    last, full = 1 << (len(passage) - 1), (1 << len(passage)) - 1
    plus, minus, distance = full, 0, len(passage)
    best = distance
    for char in text:
        equal = places.get(char, 0)
        diagonal = (((equal & plus) + plus) ^ plus) | equal | minus
        up = minus | ~(diagonal | plus) & full
        down = plus & diagonal
        if up & last:
            distance += 1
        elif down & last:
            distance -= 1
            if distance < best:
                best = distance
        up, down = up << 1 & full, down << 1 & full
        plus = down | ~(diagonal | up) & full
        minus = up & diagonal
    return best


def char_places(passage: str) -> dict[str, int]:
    """Per character a bit mask of where it stands in the passage."""
    places: dict[str, int] = defaultdict(int)
    for i, char in enumerate(passage):
        places[char] |= 1 << i
    return dict(places)


def word_boundary(text: str, place: int) -> bool:
    """Whether a word of the normalised text may start or end before the character at ``place``."""
    around = text[max(0, place - 1):place + 1]
    return place in (0, len(text)) or " " in around or _UNSPACED.search(around) is not None


class PassageFinder:
    """All passages of one block of items, ready to be found in texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = [(item, text, int(len(text) * error_rate) if len(text) >= SHORT else 0, char_places(text))
                      for item, text in items]
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, text, errors, _) in enumerate(self.items):
            for offset, piece in cut(text, errors):
                pieces[piece].append((number, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.automaton.add_word(piece, (len(piece), uses))
        self.automaton.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int, int]]:
        """(item, distance, length of the passage) for each passage that is in the text within its error budget."""
        text = normalise(text)
        if not self.items or not text:
            return []
        starts: dict[int, list[int]] = defaultdict(list)
        for end, (length, uses) in self.automaton.iter(text):
            for number, offset in uses:
                starts[number].append(end + 1 - length - offset)
        found = []
        for number, at in starts.items():
            item, passage, errors, places = self.items[number]
            if len(passage) < SHORT:
                if any(word_boundary(text, start) and word_boundary(text, start + len(passage)) for start in at):
                    found.append((item, 0, len(passage)))
                continue
            if passage in text:
                found.append((item, 0, len(passage)))
                continue
            distances = [myers_distance(passage, text[low:high], places)
                         for low, high in self._windows(sorted(at), len(passage), errors)]
            if min(distances) <= errors:
                found.append((item, min(distances), len(passage)))
        return sorted(found)

    @staticmethod
    def _windows(starts: list[int], length: int, errors: int) -> Iterator[tuple[int, int]]:
        """Stretches of text that hold every match around the supposed starts; near ones are joined."""
        low = high = None
        for start in starts:
            if high is not None and start - errors <= high - length:
                high = start + length + errors
                continue
            if high is not None:
                yield max(0, low), max(0, high)
            low, high = start - errors, start + length + errors
        yield max(0, low), max(0, high)


def passage_blocks(benchmark: DataFrame, least_length: int, block_chars: int) -> Iterator[Broadcast]:
    """The normalised items, sent to the executors in blocks of about ``block_chars`` characters."""
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull() & F.col("item_id").isNotNull())
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_chars))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        passages = [(row["item_id"], normalise(row["text"])) for row in rows]
        yield benchmark.sparkSession.sparkContext.broadcast([p for p in passages if len(p[1]) >= max(1, least_length)])


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, error_rate: float = 0.07, least_length: int = 1,
               block_chars: int = 4_000_000) -> DataFrame:
    """``doc_id, item_id, distance, length`` for each benchmark item that a document holds, edits allowed.

    An item may differ by ``error_rate`` edits per character of its normalised text, and one of fewer
    than ``SHORT`` characters not at all.  ``length`` is that of the normalised item: a text may hold a
    very short one by chance, which the caller can judge, or leave out items below ``least_length``.
    Null texts take no part.  The items go to the executors in blocks of about ``block_chars`` characters, one pass over
    the documents for each block, so a large benchmark needs more passes but no more memory.  Documents
    with a null id are reported with it; an item or document that occurs twice is reported once.
    """
    found = before = None
    for shared in passage_blocks(benchmark, least_length, block_chars):
        if before:  # its pass is written, so that only one block is in memory at a time
            found = stage(found, "leaks")
            before.destroy()
        before = shared

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            finder = PassageFinder(shared.value, error_rate)
            for batch in small_slices(batches):
                hits = [(doc, *hit) for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
                        for hit in finder.find(text)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([h[i] for h in hits], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
                    names=["doc_id", "item_id", "distance", "length"])

        part = docs.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, distance int, length int")
        found = part if found is None else found.unionByName(part)
    return found.groupBy("doc_id", "item_id").agg(
        F.min("distance").alias("distance"), F.min_by("length", "distance").alias("length"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, *, error_rate: float = 0.07, least_length: int = 1,
                  block_chars: int = 4_000_000) -> DataFrame:
    """The rows of ``docs`` with all their columns, without those that hold a benchmark item (``find_leaks``).

    Documents with very short items go too; a higher ``least_length`` keeps them.
    """
    before = None
    for shared in passage_blocks(benchmark, least_length, block_chars):
        if before:  # its pass is written, so that only one block is in memory at a time
            docs = stage(docs, "documents-without-leaks")
            before.destroy()
        before = shared

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            finder = PassageFinder(shared.value, error_rate)
            for batch in small_slices(batches):
                clean = [not finder.find(text) for text in batch["text"].to_pylist()]
                yield batch.filter(pa.array(clean, pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
