"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  An n-gram is the product of its letters' vectors,
each rotated by its place, so that order matters.  A text, and likewise a language, is the sum of its
n-grams; a text gets the language whose prototype has the largest cosine with it.

Sums of n-gram vectors depend on the counts only.  Training therefore counts n-grams per language
on the executors and bundles a bounded table of counts once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.llm.common import small_slices

#: Symbols letters are mapped to: 0 is any gap between words, 1-26 are a-z, others share the rest.
SYMBOLS = 64
NGRAM = 3
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _symbol_table() -> np.ndarray:
    """For each code point its symbol; everything but letters is a gap."""
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            low = ord(char.lower()[0])
            table[code] = low - 96 if 97 <= low <= 122 else 27 + (low * 2654435761 >> 7) % (SYMBOLS - 27)
    return table


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct letter n-grams of a text as numbers, and how often each occurs.

    Gaps between words count as one symbol.  A text without letters has none.
    """
    symbols = _symbol_table()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    if not symbols.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    padded = np.concatenate(([0], symbols, [0])).astype(np.int32)
    padded = padded[np.concatenate(([True], (padded[1:] != 0) | (padded[:-1] != 0)))]
    codes = (padded[:-2] * SYMBOLS + padded[1:-1]) * SYMBOLS + padded[2:]
    return np.unique(codes, return_counts=True)


@dataclass(frozen=True)
class Profiles:
    """Prototypes of the languages, one row each, scaled to length 1."""

    languages: tuple[str, ...]
    letters: np.ndarray
    prototypes: np.ndarray

    def bundle(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return bundle(self.letters, grams, counts)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its cosine (0 to 1); ``und`` and 0 for a text without letters."""
        grams, counts = ngram_counts(text or "")
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        vector = self.bundle(grams, counts)
        cosines = self.prototypes @ vector / max(float(np.linalg.norm(vector)), 1e-9)
        best = int(cosines.argmax())
        return self.languages[best], float(min(1.0, max(0.0, cosines[best])))


def letter_vectors(dimensions: int, seed: int) -> np.ndarray:
    """Per place in the n-gram and symbol a vector of signs; places are rotations of the same letters."""
    signs = np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (SYMBOLS, dimensions))
    return np.stack([np.roll(signs, place, axis=1) for place in range(NGRAM)])


def bundle(letters: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of the n-grams' vectors, each as often as it occurs."""
    total = np.zeros(letters.shape[2], np.float32)
    for start in range(0, len(grams), 4096):
        part = grams[start:start + 4096]
        bound = letters[2][part % SYMBOLS]
        bound *= letters[1][part // SYMBOLS % SYMBOLS]
        bound *= letters[0][part // SYMBOLS**2]
        total += counts[start:start + 4096].astype(np.float32) @ bound.astype(np.float32)
    return total


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in small_slices(batches):
        for text, language in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
            grams, counts = ngram_counts(text)
            totals.setdefault(language, np.zeros(SYMBOLS**NGRAM, np.int64))[grams] += counts
    for language, counts in totals.items():
        grams = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(grams), pa.string()), pa.array(grams, pa.int64()),
             pa.array(counts[grams], pa.int64())], names=["lang", "gram", "n"])


def learn_profiles(labelled: DataFrame, dimensions: int = 1024, seed: int = 5) -> Profiles:
    """Prototypes from every row of ``labelled`` (``text``, ``lang``); rows with a null do not count.

    Only the counts of at most ``SYMBOLS ** NGRAM`` n-grams per language reach the driver.  Without
    any labelled row there are no languages, and every text is undetermined.
    """
    usable = labelled.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counted = usable.mapInArrow(_count_by_language, "lang string, gram long, n long")
    table = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    names = np.array(table["lang"].to_pylist(), object)
    grams, counts = table["gram"].to_numpy(), table["n"].to_numpy()
    letters = letter_vectors(dimensions, seed)
    languages = tuple(sorted(set(names)))
    rows = [bundle(letters, grams[names == name], counts[names == name]) for name in languages]
    prototypes = np.array([row / max(float(np.linalg.norm(row)), 1e-9) for row in rows], np.float32)
    return Profiles(languages, letters, prototypes.reshape(len(languages), dimensions))


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` from its whole text.

    ``und`` with score 0 for a text that is null, empty or has no letter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            found = [shared.value.predict(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """The rows of ``docs`` whose language can be told, with all their columns; a null ``lang`` gets that language."""
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            found = pa.array([shared.value.predict(text)[0] for text in batch["text"].to_pylist()], pa.string())
            place = batch.schema.get_field_index("lang")
            lang = pc.coalesce(batch["lang"], found.cast(batch["lang"].type))
            yield batch.set_column(place, batch.schema.field(place), lang).filter(pc.not_equal(found, UNDETERMINED))

    return docs.mapInArrow(keep, docs.schema)
