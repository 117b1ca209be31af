"""Finds licence notices in documents, paragraph by paragraph.

A softmax regression over words and word pairs, trained on notices of each licence family and on
ordinary paragraphs, names the family or says unknown. Its probabilities are calibrated on held-out
paragraphs. A finding counts only when the paragraph's word triples also occur in the family's
known notices, so prose about licences is not reported. Paragraphs that grant a licence in customary
words but match no family are reported as unknown. Lines of a wrapped sentence are one paragraph, and
statements that something is not under a licence don't count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trilha.llm.words import LETTERS, hash_words, mix, shingle_set, small_batches

# Customary notices of common licence families, one paragraph each.
NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License, version 2.1 or later.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "BSD": (
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "CC-BY-NC-SA": (
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC-ND": (
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ),
    "AGPL": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
    ),
    "ISC": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "EPL": (
        "Licensed under the Eclipse Public License, version 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    ),
    "zlib": (
        "Released under the zlib License.",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    ),
    "Artistic": (
        "Licensed under the Artistic License 2.0.",
        "This is free software; you can redistribute it and/or modify it under the terms of the Artistic License 2.0.",
    ),
    "BSL-1.0": (
        "Distributed under the Boost Software License, Version 1.0.",
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at http://www.boost.org/LICENSE_1_0.txt)",
    ),
    "public domain": (
        "Released into the public domain under CC0 1.0.",
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ),
}
# Ordinary sentences that speak of licences without granting one.
OTHER_TEXTS = (
    "You need a driving license to rent a car.", "The license fee went up by ten percent this year.",
    "Please read the terms of the agreement before you sign.", "The software is sold with a two year warranty.",
    "The restaurant lost its license under the new law.", "Copyright law differs between countries.",
    "The general public was not permitted to enter.", "This version of the work is free for students.",
)
# Wordings that grant a licence, whichever it is.
GRANT = (
    r"(?i)\b(licen[sc]ed|released|distributed|redistribute|published|available|provided|governed|covered|modify)\b[^.]{0,40}?"
    r"\b(under|by|subject to)\s+(an?\s+|the\s+)?(terms\s+(and\s+conditions\s+)?of\s+)?[^.;]{0,80}?\b(public\s+)?licen[sc]e\b"
    r"|\bpermission\b[^.]{0,120}\bis\s+(hereby\s+)?granted\b|\bpermission\s+is\s+(hereby\s+)?granted\b"
)
# Statements that no licence holds, up to the end of their sentence, and licences that are permits or laws.
IGNORED = (
    r"(?i)\b(not|never|no\s+longer|isn't|aren't|wasn't|weren't)\s+((yet|currently|itself|being|been|be|made)\s+)*"
    r"(licen[sc]ed|released|distributed|published|available|covered|governed)\s+(under|by)\b([^.;!?]|[.;!?]\S)*"
    r"|\b(driving|driver's|liquor|alcohol|business|marriage|fishing|hunting)\s+licen[sc]es?(\s+(act|law|fee|board|office)s?)?\b"
)
# A line goes on in the next one if it stops within a phrase, or if the next one starts in lower case without a full stop before it.
BROKEN_OFF = r"(?i)(,|\b(a|an|and|at|by|for|in|of|on|or|that|the|this|to|under|with))\s*$"
SENTENCE_END = r"[.!?:][\"')\]]*\s*$"
LOWER_START = r"^[\s#*/;-]*[a-z(]"
UNKNOWN = "unknown"
FAMILIES = (UNKNOWN, *NOTICES)
SAMPLE_DOCUMENTS = 300
VARIANTS = 24


def mention(notice: str) -> str:
    """A reference to the licence that a family's first notice names, such as "See the MIT License."."""
    return "See the " + notice.split(" under ")[-1].removeprefix("the ")


KNOWN_TEXTS = {family: (*notices, mention(notices[0])) for family, notices in NOTICES.items()}


def _paragraphs(lines: pa.ListArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Lines joined where a sentence is wrapped; also the text each paragraph belongs to and its first line there."""
    parents, flat = pc.list_parent_indices(lines).to_numpy(), pc.list_flatten(lines)

    def like(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(flat, pattern).to_numpy(zero_copy_only=False)

    starts = np.ones(len(flat), bool)
    filled = like(r"\S")
    goes_on = like(BROKEN_OFF)[:-1] | (~like(SENTENCE_END)[:-1] & like(LOWER_START)[1:])
    starts[1:] = (parents[1:] != parents[:-1]) | ~filled[1:] | ~filled[:-1] | ~goes_on
    first = np.flatnonzero(starts)
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(first, len(flat)).astype(np.int32)), flat), " ")
    return joined, parents[first], first - np.searchsorted(parents, parents[first])


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and adjacent pairs, and the text each belongs to."""
    words, at = hash_words(texts, LETTERS)
    owner = np.repeat(np.arange(len(texts)), np.diff(at))
    inside = np.flatnonzero(owner[:-1] == owner[1:])
    pairs = mix(words[inside] + np.uint64(5) * words[inside + 1])
    return np.concatenate((words, pairs)), np.concatenate((owner, owner[inside]))


def _triples(text: str) -> np.ndarray:
    return shingle_set(hash_words(pa.array([text]), LETTERS)[0], 3)


@dataclass
class LicenceModel:
    features: np.ndarray
    weights: np.ndarray  # a row per feature, a column per family; the last row holds the intercepts
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        hashes, owner = _features(texts)
        at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
        hit = self.features[at] == hashes
        cells = np.unique(owner[hit] * len(self.features) + at[hit])
        text, feature = np.divmod(cells, len(self.features))
        out = np.tile(self.weights[-1], (len(texts), 1))
        np.add.at(out, text, self.weights[feature])
        return out

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        scaled = self.logits(texts) / self.temperature
        scaled = np.exp(scaled - scaled.max(axis=1, keepdims=True))
        return scaled / scaled.sum(axis=1, keepdims=True)


def train(ordinary: list[str], seed: int = 0) -> LicenceModel:
    """Fit on incomplete and framed variants of KNOWN_TEXTS against ordinary paragraphs."""
    rng = np.random.default_rng(seed)
    fillers = [w for p in ordinary[:200] for w in p.split()[:20]] or ["note"]
    texts, labels = [], []
    for label, notices in enumerate(KNOWN_TEXTS.values(), 1):
        for notice in notices:
            words = notice.split()
            for _ in range(VARIANTS):
                kept = [w for w in words if rng.random() > 0.08] or words
                before, behind = (list(rng.choice(fillers, rng.integers(0, 4))) for _ in range(2))
                texts.append(" ".join((*before, *kept, *behind)))
                labels.append(label)
    others = [p for p in ordinary if p.strip()] + list(OTHER_TEXTS) * 5 + ["", "a"]
    texts, labels = pa.array(texts + others), np.array(labels + [0] * len(others))
    hashes, owner = _features(texts)
    cells = np.unique(np.column_stack((hashes, owner.astype(np.uint64))), axis=0)
    keys, counts = np.unique(cells[labels[cells[:, 1].astype(np.int64)] > 0, 0], return_counts=True)
    keys = keys[counts >= 5]
    x = np.zeros((len(texts), len(keys) + 1))
    x[:, -1] = 1
    at = np.minimum(np.searchsorted(keys, cells[:, 0]), len(keys) - 1)
    hit = keys[at] == cells[:, 0]
    x[cells[hit, 1].astype(np.int64), at[hit]] = 1
    held = rng.random(len(texts)) < 0.25
    target = np.eye(len(FAMILIES))[labels]
    weights, speed = np.zeros((x.shape[1], len(FAMILIES))), 0.0
    rate = 2.0 / x[~held].sum(axis=1).max()
    for _ in range(400):
        logits = x[~held] @ weights
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        speed = 0.9 * speed - rate * (x[~held].T @ (p - target[~held]) / (~held).sum() + 1e-4 * weights)
        weights += speed
    model = LicenceModel(keys, weights)

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -np.log(np.maximum(model.probabilities(texts.filter(pa.array(held)))[np.arange(held.sum()), labels[held]], 1e-12)).mean()

    model.temperature = min((0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 3.0), key=loss)
    return model


def ordinary_paragraphs(docs: DataFrame, text_column: str = "text") -> list[str]:
    """Paragraphs of SAMPLE_DOCUMENTS documents, without those that share word triples with a notice."""
    known = np.unique(np.concatenate([_triples(n) for notices in KNOWN_TEXTS.values() for n in notices]))
    line = F.substring(F.element_at(F.split(F.col(text_column), "\n"), 1), 1, 2000).alias("line")
    picked = docs.where(F.col(text_column) != "").select(F.xxhash64(text_column).alias("hash"), line).orderBy("hash", "line").limit(SAMPLE_DOCUMENTS)
    return [r["line"] for r in picked.collect() if not np.isin(_triples(r["line"]), known).any()]


def find_licences(
    docs: DataFrame, model: LicenceModel, id_column: str = "doc_id", text_column: str = "text",
    least_probability: float = 0.5, least_overlap: float = 0.5,
) -> DataFrame:
    """One row per licence notice: id, paragraph (its first line's number from 0), family, probability, overlap, notice.

    overlap is the share of the paragraph's word triples, or of those of the notice nearest to it, that both
    have. The family is unknown where a licence is granted that matches none of NOTICES; probability is then
    that of no known family. Null and empty texts have no notices. Every line of every text is classified,
    with those that continue it; denials (IGNORED) are left out of the judgement, not of the notice.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    known = {family: [_triples(n) for n in notices] for family, notices in KNOWN_TEXTS.items()}

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            lines = pc.split_pattern(pc.fill_null(batch["text"], ""), "\n")
            notices, parents, places = _paragraphs(lines)
            texts = pc.replace_substring_regex(notices, IGNORED, " ")
            probabilities = model.probabilities(texts)
            best = probabilities.argmax(axis=1)
            named = (best > 0) & (probabilities.max(axis=1) >= least_probability)
            grants = pc.match_substring_regex(texts, GRANT).to_numpy(zero_copy_only=False)
            rows = []
            for i in np.flatnonzero(named | grants):
                text, label = texts[int(i)].as_py(), best[i] if named[i] else 0
                own = _triples(text)
                overlaps = {
                    family: max(len(np.intersect1d(own, n)) / max(1, min(len(own), len(n))) for n in notices)
                    for family, notices in known.items() if label == 0 or family == FAMILIES[label]
                }
                overlap = max(overlaps.values())
                if overlap < least_overlap:
                    label = 0
                if label or grants[i]:
                    rows.append((int(parents[i]), int(places[i]), FAMILIES[label], float(probabilities[i, label]), overlap, notices[int(i)].as_py()))
            document, *columns = zip(*rows) if rows else [()] * 6
            types = (pa.int32(), pa.string(), pa.float64(), pa.float64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(document, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["id", "paragraph", "family", "probability", "overlap", "notice"],
            )

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = texts.mapInArrow(scan, f"id {kind}, paragraph int, family string, probability double, overlap double, notice string")
    return found.withColumnRenamed("id", id_column)
