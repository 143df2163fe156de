"""Find licence notices in documents and name their family.

A notice is a line, or some neighbouring lines of a paragraph over which it is wrapped.  A
logistic regression over sparse word n-grams says which licence family such lines belong to,
or that they are no notice.  Its probabilities are calibrated on texts it has not seen.  Only
families count of which the lines hold most word pairs of a known notice.  Statements of
rights and licences that belong to no listed family are reported as ``unknown``.

The model is trained on variants of the notices below, and on lines of the corpus.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.tables import documents
from pitchside.llm.words import mix, room, slices, word_hashes

UNKNOWN = "unknown"
#: Public notices by licence family.  ``{}`` stands for the name of any other licence.
NOTICES = {
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT License. See the LICENSE file in the project root for details.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "The MIT License (MIT)",
        "MIT License",
        "SPDX-License-Identifier: MIT",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS",
        "Apache License Version 2.0, January 2004",
        "Apache License",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Licensed under the GNU General Public License as published by the Free Software Foundation",
        "GNU General Public License Version 3, 29 June 2007",
        "GNU General Public License",
        "You should have received a copy of the GNU General Public License along with this program.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "SPDX-License-Identifier: GPL-2.0-only",
    ],
    "bsd": [
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software",
        "BSD 3-Clause License",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "creative_commons": [
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License 4.0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work. CC0",
        "SPDX-License-Identifier: CC-BY-4.0",
    ],
    "mozilla": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Released under the Mozilla Public License 2.0.",
        "Mozilla Public License Version 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    UNKNOWN: [
        "All rights reserved.",
        "Licensed under the {} License.",
        "Licensed under the {} License, Version 2.0.",
        "Licensed under the {} License, v. 2.0.",
        "Released under the {} License.",
        "Released under the {} License 2.0.",
        "This work is licensed under the {} License, version 3.",
        "This work is licensed under a {} License.",
        "Distributed under the terms of the {} License.",
        "Distributed under the {} License, Version 1.0.",
        "This program is made available under the terms of the {} License.",
        "Use of this source code is governed by the {} license that can be found in the LICENSE file.",
        "This is free and unencumbered software released into the public domain.",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications",
        "The software is provided as is, without warranty of any kind, express or implied, including but not limited to the warranties of merchantability",
        "SPDX-License-Identifier: {}",
        "This software is proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ],
}
#: Licences of no listed family, from which the model learns that the name does not matter.
OTHER_NAMES = ["Eclipse Public", "ISC", "Boost Software", "zlib", "Artistic", "European Union Public", "Python Software Foundation", "PostgreSQL", "SIL Open Font", "Commercial"]
#: Sentences that speak of licences without being a notice.
OTHER_SENTENCES = [
    "The driver showed a valid license to the officer.", "A license is required to fish in this lake.", "The film was released under a new title.",
    "Permission to enter the building was granted by the owner.", "The software was distributed to all members of the public.",
    "This work is part of a larger series about public life.", "The general public may visit the foundation on Sundays.",
    "The doctor was licensed under the old act.", "The prisoners were released under the new rules of the court.", "All seats are reserved.",
    "Grain was distributed under the terms of the treaty.",
    "Human rights are the subject of all her books.",
]
#: Sentences that only mention a licence by one of these titles.
MENTIONS = [
    "Most students in the survey had heard of the {} before.", "She explained how the {} differs from older ones.", "Courts have ruled on the {} several times.",
    "He likes the {} because it is short.", "The {} was written in the last century.", "Nobody at the meeting wanted to talk about the {} again.",
]
TITLES = ["MIT License", "Apache License", "GNU General Public License", "BSD License", "Mozilla Public License", "Creative Commons License"]
FAMILIES = ["none", *NOTICES]
#: Corpus lines that the model learns as ordinary text, the documents they come from, and variants of each notice.
CORPUS_LINES, CORPUS_DOCS, VARIANTS = 1000, 200, 40
LEAST_PROBABILITY, LEAST_MATCH = 0.5, 0.6
NGRAMS = 3


def _words(texts) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(texts, fold_case=True, marks=False)


def _ngrams(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all n-grams of one to three words inside each text, and the first and last word of each."""
    left, at = room(counts), np.arange(len(words))
    hashes, first, last, gram = [words], [at], [at], words
    for size in range(2, NGRAMS + 1):
        gram = mix(gram[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[size - 1:])
        full = np.flatnonzero(left[:len(gram)] >= size)
        hashes.append(gram[full])
        first.append(full)
        last.append(full + size - 1)
    return np.concatenate(hashes), np.concatenate(first), np.concatenate(last)


class LicenceModel:
    """Multinomial logistic regression over the n-grams of the notices."""

    def __init__(self, ordinary: list[str], seed: int = 6):
        notices = [(f, n) for f, own in enumerate(NOTICES.values(), 1) for n in own]
        parts = [re.split(r"\s*\{\}\s*", n) for _, n in notices]
        self.known = np.unique(_ngrams(*_words(pa.array([x for p in parts for x in p])))[0])
        self.filter = np.zeros(1 << 16, bool)
        self.filter[self.known & np.uint64(0xFFFF)] = True
        self.families = np.array([f for f, _ in notices])
        self.reach = 2 * max(len(n.split()) for _, n in notices)
        self.pairs = np.zeros((len(notices), len(self.known)), bool)  # word pairs of each notice
        for row, own in zip(self.pairs, parts):
            for part in own:
                hashes, first, last = _ngrams(*_words(pa.array([part])))
                row[np.searchsorted(self.known, hashes[last == first + 1])] = True
        held = np.array([self.pairs[self.families == f].any(0) for f in range(len(FAMILIES))])
        self.own = held & (held.sum(0) == 1)  # word pairs that only one family has
        plain = ~self._resembling(pa.array(ordinary, pa.string()))
        self._fit(*self._examples([x for x, keep in zip(ordinary, plain) if keep], random.Random(seed)), np.random.default_rng(seed))

    def _resembling(self, lines) -> np.ndarray:
        """Whether each line holds most word pairs of a notice."""
        words, counts = _words(lines)
        first, _, place = self.features(words, counts)
        held = np.zeros((len(counts), len(self.known)), np.float32)
        held[np.repeat(np.arange(len(counts)), counts)[first], place] = 1
        return (held @ self.pairs.T >= LEAST_MATCH * self.pairs.sum(1)).any(1)

    @staticmethod
    def _examples(ordinary: list[str], draw: random.Random) -> tuple[pa.Array, np.ndarray]:
        """Ordinary texts and variants of all notices, with the number of their family."""
        mentions = [m.format(title) for m in MENTIONS for title in TITLES]
        texts = (OTHER_SENTENCES + mentions) * (VARIANTS // 2) + ordinary
        labels = [0] * len(texts)
        for label, notices in enumerate(NOTICES.values(), 1):
            for notice in notices:
                for k in range(VARIANTS):
                    words = [w for w in notice.replace("{}", draw.choice(OTHER_NAMES)).split() if k == 0 or draw.random() > 0.1]
                    # A bare title is a notice only if it stands alone.
                    around = draw.choice(ordinary or OTHER_SENTENCES).split()[:draw.randint(0, 40) if k % 2 and notice not in TITLES else 0]
                    texts.append(" ".join(words + around))
                    labels.append(label)
        return pa.array(texts), np.array(labels)

    def features(self, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Known n-grams inside each text: first word, last word and number."""
        hashes, first, last = _ngrams(words, counts)
        maybe = np.flatnonzero(self.filter[hashes & np.uint64(0xFFFF)])
        place = np.minimum(np.searchsorted(self.known, hashes[maybe]), len(self.known) - 1)
        found = self.known[place] == hashes[maybe]
        return first[maybe[found]], last[maybe[found]], place[found]

    def _fit(self, texts, labels: np.ndarray, draw) -> None:
        words, counts = _words(texts)
        first, _, place = self.features(words, counts)
        owner, scale = np.repeat(np.arange(len(counts)), counts)[first], 1 / np.sqrt(np.maximum(counts, 1))
        x = np.zeros((len(labels), len(self.known) + 1))
        x[owner, place] = scale[owner]
        x[:, -1] = 1
        y, fit = np.eye(len(FAMILIES))[labels], draw.random(len(labels)) < 0.8
        self.weights, self.sharpness = np.zeros((x.shape[1], len(FAMILIES))), 1.0
        speed = np.zeros_like(self.weights)
        for _ in range(300):
            error = self._chances(x[fit] @ self.weights) - y[fit]
            speed = 0.9 * speed - 2.0 * (x[fit].T @ error / fit.sum() + 1e-5 * self.weights)
            self.weights += speed
        rest = x[~fit] @ self.weights
        loss = lambda s: -np.log(np.maximum((self._chances(rest * s) * y[~fit]).sum(1), 1e-12)).mean()
        self.sharpness = min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0), key=loss)

    @staticmethod
    def _chances(scores: np.ndarray) -> np.ndarray:
        e = np.exp(scores - scores.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def _windows(self, first: np.ndarray, last: np.ndarray, place: np.ndarray, counts: np.ndarray, paragraph: np.ndarray) -> np.ndarray:
        """First and last line of all places that the model takes for a notice of some kind.

        ``first`` and ``last`` have the first and last word of each known n-gram, ``counts`` the
        words of each line and ``paragraph`` its paragraph.  Places of several lines begin and end
        with lines that have known n-grams, and are at most twice as long as the longest notice.
        """
        ends = np.cumsum(counts)
        begins = ends - counts
        weights = self.weights[place]
        total = lambda order: np.concatenate([np.zeros((1, weights.shape[1])), np.cumsum(weights[order], 0)])
        by_last = np.argsort(last, kind="stable")
        before = total(slice(None))[np.searchsorted(first, begins)]
        until = total(by_last)[np.searchsorted(last[by_last], ends)]
        known = np.searchsorted(first, ends) > np.searchsorted(first, begins)
        found, begin, lines = [], np.flatnonzero(known), 0
        while len(begin):
            end = begin + lines
            words = ends[end] - begins[begin]
            scores = self.weights[-1] + (until[end] - before[begin]) / np.sqrt(words)[:, None]
            notice = known[end] & (self._chances(scores * self.sharpness)[:, 0] <= 1 - LEAST_PROBABILITY)
            found.append(np.stack([begin, end], 1)[notice])
            lines += 1
            begin = begin[(words < self.reach) & (begin + lines < len(counts))]
            begin = begin[paragraph[begin + lines] == paragraph[begin]]
        return np.concatenate(found) if found else np.empty((0, 2), np.int64)

    def _candidates(self, lines, docs: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, float]]:
        """Neighbouring lines that may be a notice: first and last line, known n-grams and scale."""
        words, counts = _words(lines)
        starts = counts == 0
        starts[1:] |= docs[1:] != docs[:-1]
        paragraph, ends = np.cumsum(starts), np.cumsum(counts)
        first, last, place = self.features(words, np.bincount(paragraph, counts).astype(np.int64))
        order = np.argsort(first, kind="stable")
        first, last, place = first[order], last[order], place[order]
        for a, b in self._windows(first, last, place, counts, paragraph).tolist():
            begin, end = ends[a] - counts[a], ends[b]
            own = slice(*np.searchsorted(first, [begin, end]))
            yield a, b, np.unique(place[own][last[own] < end]), 1 / np.sqrt(end - begin)

    def _judge(self, grams: np.ndarray, scale: float) -> tuple[int, float, float, int]:
        """Family (0 if it is no notice), probability, template match and pairs of the template in one text.

        The family is the likeliest one that a template confirms.  A listed family also needs a
        word pair that only its notices have, and goes before the unknown one.
        """
        chances = self._chances((self.weights[-1] + self.weights[grams].sum(0) * scale)[None] * self.sharpness)[0]
        if 1 - chances[0] < LEAST_PROBABILITY:
            return 0, float(chances[0]), 0.0, 0
        held = self.pairs[:, grams].sum(1)
        matches = held / self.pairs.sum(1)
        best = np.array([matches[self.families == f].max(initial=0) for f in range(len(FAMILIES))])
        fits, unknown = (best >= LEAST_MATCH) & self.own[:, grams].any(1), FAMILIES.index(UNKNOWN)
        fits[unknown] = False
        family = int(np.where(fits, chances, 0).argmax()) or (unknown if best[unknown] >= LEAST_MATCH else 0)
        most = held[(self.families == family) & (matches >= LEAST_MATCH)].max(initial=0)
        return family, float(chances[family]), float(best[family]), int(most)

    def predict(self, lines, docs: np.ndarray) -> list[tuple[int, int, str, float, float]]:
        """First line, last line, family, probability and template match of each notice.

        ``docs`` numbers the document of each line.  Of notices that overlap, one of a listed
        family counts first, then the one with more word pairs, where each line costs one.
        """
        judged = [(a, b, *self._judge(grams, scale)) for a, b, grams, scale in self._candidates(lines, docs)]
        taken, found = set(), []
        for a, b, family, chance, match, held in sorted(judged, key=lambda x: (FAMILIES[x[2]] == UNKNOWN, x[1] - x[0] - x[5], x[:2])):
            if family and taken.isdisjoint(range(a, b + 1)):
                taken.update(range(a, b + 1))
                found.append((a, b, FAMILIES[family], chance, match))
        return sorted(found)


def _scan(model: LicenceModel):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 8 << 20):
            lines = pc.split_pattern(pc.fill_null(batch.column("text"), ""), "\n")
            doc, flat = pc.list_parent_indices(lines), pc.list_flatten(lines)
            first = lines.offsets.to_numpy() - lines.offsets[0].as_py()
            number, last, family, chance, match = list(zip(*model.predict(flat, doc.to_numpy()))) or ((),) * 5
            line = ["\n".join(flat[a:b + 1].to_pylist()) for a, b in zip(number, last)]
            number = pa.array(number, pa.int64())
            owner = doc.take(number)
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(owner), pa.array(number.to_numpy() - first[owner.to_numpy()], pa.int64()), pa.array(family, pa.string()),
                pa.array(chance, pa.float64()), pa.array(match, pa.float64()), pa.array(line, pa.string())],
                ["id", "line_no", "family", "probability", "template_match", "line"])
    return scan


def find_licences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per licence notice: ``doc_id``, ``line_no`` (from 0), ``family``, ``probability``, ``template_match`` and ``line``.

    A notice wrapped over several lines is one row: ``line_no`` is its first line, and ``line``
    has all of them.  Notices of no listed family have the family ``unknown``.  A line that only names the
    owner of a copyright states no terms and is no notice.

    The model also learns from at most ``CORPUS_LINES`` lines of the ``CORPUS_DOCS``
    documents whose ids hash lowest; the search covers every line.

    Null and empty texts have no notices.  Repeated rows and null ids are searched row by
    row.  Other columns are ignored.  No rows give no rows.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    chosen = rows.select("id").orderBy(F.xxhash64("id"), "id").limit(CORPUS_DOCS).distinct()
    lines = rows.join(F.broadcast(chosen), "id").select(F.explode(F.split("text", "\n")).alias("line"))
    ordinary = lines.where("length(line) between 1 and 1000 and not line rlike '(?i)licen[cs]e|CC BY|rights reserved'").orderBy(F.xxhash64("line"), "line").limit(CORPUS_LINES)
    model = LicenceModel([r[0] for r in ordinary.collect()])
    found = rows.mapInArrow(_scan(model), f"id {rows.schema['id'].dataType.simpleString()}, line_no long, family string, probability double, template_match double, line string")
    return found.withColumnRenamed("id", doc_id)


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_licences(documents(spark, tables_dir))
