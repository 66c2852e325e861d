"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut at two places into prefix, middle and suffix, which are written with markers in the order
prefix-suffix-middle (``psm``) or suffix-prefix-middle (``spm``); some texts stay ``plain``.  Cuts never
split a character: an index of the multibyte characters alone converts between places in code points and
in UTF-8 bytes, so long stretches of ASCII cost nothing.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwell.llm.common import small_slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

#: What each byte of a text is: the start of some other character, a letter, or within a character.
_OTHER, _LETTER, _WITHIN = range(3)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = _LETTER
_KIND[0x80:0xC0] = _WITHIN


class MultibyteIndex:
    """Where the characters of more than one byte stand, and how many bytes they add."""

    def __init__(self, data: np.ndarray):
        self._in_bytes = np.flatnonzero(data >= 0xC0)
        lead = data[self._in_bytes]
        excess = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self._before = np.concatenate(([0], np.cumsum(excess)))
        self._in_chars = self._in_bytes - self._before[:-1]
        self.n_chars = len(data) - int(self._before[-1])

    def to_chars(self, places: np.ndarray) -> np.ndarray:
        """Places in bytes, each at the start of a character, as places in code points."""
        return places - self._before[np.searchsorted(self._in_bytes, places)]

    def to_bytes(self, places: np.ndarray) -> np.ndarray:
        """Places in code points as places in bytes."""
        return places + self._before[np.searchsorted(self._in_chars, places)]


def token_starts(data: np.ndarray) -> np.ndarray:
    """First bytes of the tokens: runs of the letters A to Z, and every other character by itself."""
    kind = _KIND[data]
    starts = kind == _LETTER
    starts[1:] &= kind[:-1] != _LETTER
    return np.flatnonzero(starts | (kind == _OTHER))


def _rearrange(text: bytes, draws: tuple[int, ...], unit: str, plain_percent: int, spm_percent: int) -> tuple:
    data = np.frombuffer(text, np.uint8)
    index = MultibyteIndex(data)
    starts = token_starts(data) if unit == "token" else None
    n = index.n_chars if starts is None else len(starts)
    if not text or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= 100 - plain_percent:
        return n, "plain", None, None, text
    cuts = np.array(sorted(draw % (n + 1) for draw in draws[:2]))
    if starts is None:
        in_chars, in_bytes = cuts, index.to_bytes(cuts)
    else:
        in_bytes = np.append(starts, len(data))[cuts]
        in_chars = index.to_chars(in_bytes)
    first, second = in_bytes.tolist()
    prefix, middle, suffix = PREFIX + text[:first], MIDDLE + text[first:second], SUFFIX + text[second:]
    form = "spm" if draws[3] % 100 < spm_percent else "psm"
    output = suffix + prefix + middle if form == "spm" else prefix + suffix + middle
    return n, form, int(in_chars[0]), int(in_chars[1] - in_chars[0]), output


def fill_in_middle(docs: DataFrame, seed: int = 1, unit: str = "token", plain_percent: int = 10,
                   spm_percent: int = 20) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs`` (``doc_id``, ``text``).

    ``unit`` is what cuts fall between: ``token`` (a run of the letters A to Z, or any other character)
    or ``character``; ``n`` counts them.  Cuts and form are drawn from a hash of ``seed`` and the id, so
    reruns agree; rows that share an id share their draws, and a null id draws as an empty one.
    Empty and null texts and those that hold a marker stay plain; lengths are null for plain rows.
    """
    if unit not in ("token", "character"):
        raise ValueError(f"unit must be token or character, not {unit!r}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            rows = []
            for key, text in zip(batch["key"].to_pylist(), batch["text"].to_pylist()):
                draws = struct.unpack(">4I", hashlib.sha256(f"{seed}:{key}".encode()).digest()[:16])
                rows.append(_rearrange(text, draws, unit, plain_percent, spm_percent))
            n, form, prefix, middle, output = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(output, pa.binary())],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    texts = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("key"),
                        F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (texts.mapInArrow(run, f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output binary")
            .withColumn("output", F.decode("output", "UTF-8")))


def restored(output: Column, form: Column) -> Column:
    """The original text of an ``output`` of ``fill_in_middle``."""
    part = F.split(output, "<[PSM]>")
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))
