"""Find licence notices with a trained paragraph classifier.

A logistic regression on hashed word n-grams names the licence family of each line or ``unknown``, and the
find is confirmed by comparing the line with the family's templates: its name or most of a usual wording
must be there.  How sure the classifier must be is calibrated on every line of the corpus.  Notices that
are wrapped over several lines, also behind comment marks, are found in windows around the line breaks of
each paragraph.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.llm.common import small_slices, stage
from dwell.llm.words import ngram_hashes, word_hashes

#: Names and usual wordings of licence notices by family (SPDX names without versions).
TEMPLATES: dict[str, tuple[str, ...]] = {
    "Apache": ("Apache License", "Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
               "SPDX-License-Identifier: Apache-2.0"),
    "MIT": ("MIT License", "Released under the MIT License.", "This project is licensed under the terms of the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
            "SPDX-License-Identifier: MIT"),
    "GPL": ("GNU General Public License", "This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
            "SPDX-License-Identifier: GPL-3.0-or-later"),
    "LGPL": ("GNU Lesser General Public License", "This library is licensed under the GNU Lesser General Public License, version 2.1.",
             "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
             "SPDX-License-Identifier: LGPL-2.1-or-later"),
    "AGPL": ("GNU Affero General Public License",
             "This program is licensed under the GNU Affero General Public License, version 3.",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
             "SPDX-License-Identifier: AGPL-3.0-only"),
    "BSD": ("BSD License", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
            "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
            "Released under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause"),
    "MPL": ("Mozilla Public License", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "SPDX-License-Identifier: MPL-2.0"),
    "CC-BY": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA": ("Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC": ("Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC0": ("This work is dedicated to the public domain under CC0 1.0 Universal.",
            "This is free and unencumbered software released into the public domain."),
    "ISC": ("ISC License", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
            "SPDX-License-Identifier: ISC"),
    "EPL": ("Eclipse Public License",
            "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
            "SPDX-License-Identifier: EPL-2.0"),
    "BSL": ("Boost Software License", "Distributed under the Boost Software License, Version 1.0.", "SPDX-License-Identifier: BSL-1.0"),
}
UNKNOWN = "unknown"
CLASSES = (UNKNOWN, *TEMPLATES)
BITS = 16
#: Longer lines are read in windows of so many words, each starting half a window later.
WINDOW = 60
#: Words read before and after a line break, so that short notices too fill much of a window.
REACHES = (6, 12, 20, 30)
#: Text with this share of a template's word pairs may be part of a notice: no example of other text.
RESEMBLING = 0.25
_TOKEN = re.compile(r"\w+|\n")
_WORD = re.compile(r"\w+")


def _features(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of each word and of each pair of words."""
    shift = np.uint64(64 - BITS)
    return (ngram_hashes(hashes, 1) >> shift).astype(np.int64), (ngram_hashes(hashes, 2) >> shift).astype(np.int64)


def _windows(ends: np.ndarray) -> list[tuple[int, int]]:
    """First and last (exclusive) word of every line, or of its windows; ``ends`` has the end of each line."""
    windows, start = [], 0
    for end in ends.tolist():
        first = start
        while end - first > WINDOW:
            windows.append((first, first + WINDOW))
            first += WINDOW // 2
        if end > first:
            windows.append((first, end))
        start = end
    return windows


def _wrapped_windows(ends: np.ndarray) -> list[tuple[int, int]]:
    """Windows around the line breaks within paragraphs, which end at lines without words.

    Of breaks that are much closer than a window is wide, one is enough.
    """
    new = np.diff(ends, prepend=0) > 0
    bounds = np.concatenate([[0], ends[~new], ends[-1:]])  # of paragraphs, in order
    breaks = np.setdiff1d(ends[new], bounds)
    after = np.searchsorted(bounds, breaks)
    low, high = bounds[after - 1], bounds[after]
    windows = []
    for reach in REACHES:
        some = np.unique(breaks // (reach // 3), return_index=True)[1]
        windows += zip(np.maximum(low, breaks - reach)[some].tolist(), np.minimum(high, breaks + reach)[some].tolist())
    return windows


_PAIRS = {family: [{(a, b) for a, b in zip(w, w[1:])} for w in (re.findall(r"\w+", t.lower()) for t in texts)]
          for family, texts in TEMPLATES.items()}


def template_similarity(family: str, words: list[str]) -> float:
    """The largest share of a template's word pairs that the words hold."""
    pairs = set(zip(words, words[1:]))
    return max(len(template & pairs) / len(template) for template in _PAIRS[family])


def _matching_part(family: str, words: list[str], least_similarity: float) -> tuple[int, int, int, float] | None:
    """Number of pairs shared with the longest template that the words confirm, the part that holds them, similarity."""
    pairs = list(zip(words, words[1:]))
    held = set(pairs)
    confirmed = [(len(t & held), len(t & held) / len(t), i) for i, t in enumerate(_PAIRS[family])
                 if len(t & held) >= least_similarity * len(t)]
    if not confirmed:
        return None
    shared, similarity, number = max(confirmed)
    places = [i for i, pair in enumerate(pairs) if pair in _PAIRS[family][number]]
    return shared, places[0], places[-1] + 2, similarity


#: Family, start and end in code points, probability, similarity to a template.
Notice = tuple[str, int, int, float, float]


@dataclass(frozen=True)
class LicenceModel:
    weights: np.ndarray
    bias: np.ndarray
    least_similarity: float = 0.75

    def probabilities(self, hashes: np.ndarray, windows: list[tuple[int, int]]) -> np.ndarray:
        """Per window the probability of each of ``CLASSES``, from sparse dot products."""
        single, double = _features(hashes)
        sums = np.zeros((len(hashes) + 1, len(CLASSES)))
        np.cumsum(self.weights[single], axis=0, out=sums[1:])
        pairs = np.zeros((len(hashes) + 1, len(CLASSES)))
        np.cumsum(self.weights[double], axis=0, out=pairs[1:len(double) + 1])
        start, end = np.array(windows).T
        total = sums[end] - sums[start] + pairs[end - 1] - pairs[start]
        scores = total / np.sqrt(2 * (end - start) - 1)[:, None] + self.bias
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        return chance / chance.sum(axis=1, keepdims=True)

    def find(self, text: str | None) -> tuple[list[Notice], np.ndarray]:
        """The notices in a text, and how likely each window that resembles none was taken for one."""
        low = (text or "").lower()
        tokens = _TOKEN.findall(low)
        words = [t for t in tokens if t != "\n"]
        if not words:
            return [], np.empty(0)
        breaks = np.flatnonzero(np.fromiter((t == "\n" for t in tokens), bool, len(tokens)))
        ends = np.append(breaks - np.arange(len(breaks)), len(words))
        windows = _windows(ends) + _wrapped_windows(ends)
        chances = self.probabilities(word_hashes(words), windows)
        likeliest, chance = chances.argmax(axis=1), chances[:, 1:].max(axis=1)
        found, resembling = [], np.zeros(len(windows), bool)
        for i in np.flatnonzero(likeliest > 0).tolist():
            (start, end), family = windows[i], CLASSES[likeliest[i]]
            part = _matching_part(family, words[start:end], self.least_similarity)
            if part:
                shared, first, last, similarity = part
                found.append((-shared, -similarity, start + first, start + last, family, float(chance[i])))
            else:
                resembling[i] = template_similarity(family, words[start:end]) >= RESEMBLING
        # The longest match first; other windows around the same notice only tell how likely it is.
        owner, notices = np.full(len(words), -1), []
        for _, similarity, start, end, family, probability in sorted(found):
            owners = np.unique(owner[start:end]).tolist()
            if owners == [-1]:
                owner[start:end] = len(notices)
                notices.append([start, end, family, probability, -similarity])
            for known in owners:
                if known >= 0 and notices[known][2] == family:
                    notices[known][3] = max(notices[known][3], probability)
        taken = np.append(0, np.cumsum(owner >= 0))
        start, end = np.array(windows).T
        plain = chance[(taken[end] == taken[start]) & ~resembling]
        if not notices:
            return [], plain
        merged: list[list] = []
        for notice in sorted(notices):
            last = merged[-1] if merged else None
            if last and last[2] == notice[2] and notice[0] - last[1] < WINDOW:
                last[1], last[3], last[4] = notice[1], max(last[3], notice[3]), max(last[4], notice[4])
            else:
                merged.append(notice)
        places = [m.span() for m in _WORD.finditer(text if len(text) == len(low) else low)]
        return [(family, places[start][0], places[end - 1][1], probability, similarity)
                for start, end, family, probability, similarity in merged], plain


def _examples(paragraphs: list[list[str]], rng: np.random.Generator, variants: int):
    """Word lists and classes: templates with lost words and corpus words around them, and the corpus."""
    for number, family in enumerate(TEMPLATES, start=1):
        for template in TEMPLATES[family]:
            words = re.findall(r"\w+", template.lower())
            for _ in range(variants):
                kept = [w for w in words if len(words) < 5 or rng.random() > 0.08]
                around = paragraphs[rng.integers(len(paragraphs))][:rng.integers(0, 12)] if paragraphs else []
                yield (around + kept if rng.random() < 0.5 else kept + around) or words, number
    for words in paragraphs:
        yield words, 0


def learn_licences(docs: DataFrame, *, sample_documents: int = 600, variants: int = 60, epochs: int = 4,
                   seed: int = 11) -> LicenceModel:
    """Train on the templates and on lines of at most ``sample_documents`` ids, first in hash order.

    Lines that match a template, alone or with their neighbours, are left out of the unknown class.
    """
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    ids = (texts.select(F.col("doc_id").alias("_id")).distinct().orderBy(F.xxhash64("_id"), "_id").limit(sample_documents))
    chosen = (texts.join(ids, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
              .orderBy("doc_id", F.xxhash64("text")).select("text").toArrow())
    paragraphs = []
    for text in chosen["text"].to_pylist():
        lines = [[], *(_WORD.findall(line) for line in text.lower().split("\n")), []]
        for before, line, after in zip(lines, lines[1:], lines[2:]):
            near = before[-WINDOW:] + line[:WINDOW] + (after[:WINDOW] if len(line) <= WINDOW else [])
            if line and all(template_similarity(f, near) < 0.5 for f in TEMPLATES):
                paragraphs.append(line[:WINDOW])
    rng = np.random.default_rng(seed)
    prepared = []
    for words, label in _examples(paragraphs, rng, variants):
        numbers = np.concatenate(_features(word_hashes(words)))
        prepared.append((numbers, label))
    weights, bias = np.zeros((2**BITS, len(CLASSES)), np.float32), np.zeros(len(CLASSES))
    squares = np.full(2**BITS, 1e-6)
    for _ in range(epochs):
        for i in rng.permutation(len(prepared)):
            numbers, label = prepared[i]
            value = 1 / np.sqrt(len(numbers))
            scores = weights[numbers].sum(axis=0) * value + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[label] -= 1
            squares[numbers] += (error @ error) * value**2
            weights[numbers] -= (error * value)[None, :] / np.sqrt(squares[numbers])[:, None] * 0.5
            bias -= 0.01 * error
    return LicenceModel(weights, bias)


def _step(probability: np.ndarray) -> np.ndarray:
    """Tenths of log odds, so that probabilities close to 1 are told apart."""
    safe = np.clip(probability, 1e-9, 1 - 1e-9)
    return np.floor(10 * np.log(safe / (1 - safe))).astype(np.int64)


def least_probability(windows: dict[int, int], false_alarms: float) -> float:
    """The probability that at most a share of ``false_alarms`` of the windows reaches, given their number per step."""
    allowed = false_alarms * sum(windows.values())
    for step in sorted(windows, reverse=True):
        allowed -= windows[step]
        if allowed < 0:
            return float(1 / (1 + np.exp(-(step + 1) / 10)))
    return 0.0


def find_licences(docs: DataFrame, model: LicenceModel, *, false_alarms: float = 0.001) -> DataFrame:
    """``doc_id, family, start, end, probability, similarity``, one row per licence notice.

    Whole texts are read; null and empty texts have no notices.  Mentions of one family with fewer than
    ``WINDOW`` words between them are one notice; the notices of repeated rows are repeated.  A notice must
    be likelier than ``unknown``, and so likely that at most a share of ``false_alarms`` of all windows that
    resemble no notice, in all documents, is taken for one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kinds = (pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.float64(), pa.float64(), pa.int64(), pa.int64())
    names = ["doc_id", "family", "start", "end", "probability", "similarity", "step", "windows"]

    def rows_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=names)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps: Counter[int] = Counter()
        for batch in small_slices(batches):
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                notices, plain = shared.value.find(text)
                rows += [(doc, *notice, None, None) for notice in notices]
                values, counts = np.unique(_step(plain), return_counts=True)
                steps.update(dict(zip(values.tolist(), counts.tolist())))
            yield rows_of(rows)
        yield rows_of([(None,) * 6 + item for item in steps.items()])

    found = stage(docs.select("doc_id", "text").mapInArrow(
        find, "doc_id long, family string, start int, end int, probability double, similarity double, step long, windows long"),
        "licence-notices")
    # A few hundred steps at most.
    windows = dict(map(tuple, found.where("step is not null").groupBy("step").agg(F.sum("windows")).collect()))
    return (found.where(F.col("step").isNull() & (F.col("probability") >= least_probability(windows, false_alarms)))
            .drop("step", "windows"))
