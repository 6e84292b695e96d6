"""Find licence notices and name their family.

Texts are cut into paragraphs at blank lines and sentence ends, so that a notice wrapped
over several lines stays whole; their single lines are judged as well, for notices that
stand among other lines.  Of both, the one that holds more of the notice counts.  A logistic
regression over hashed one-, two- and three-word runs sorts paragraphs into licence
families and ``unknown``.  It learns from altered copies of known notices and from
ordinary paragraphs of a bounded sample.  A temperature fitted on held-out paragraphs
calibrates its probabilities.  A prediction counts only when the paragraph also holds
enough of the word pairs of one of the family's notices.

Null and empty texts have no notices.  Repeated rows are judged like any other.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.samples import distinct_texts
from leadlens.llm.text_arrays import bounded, flat_text, mixed, span_hashes, word_spans

_GNU = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"
# Usual wording of the notices of each licence family.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0", "you may not use this file except in compliance with the License", "SPDX-License-Identifier: Apache-2.0"],
    "mit": ["Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "SPDX-License-Identifier: MIT"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License", _GNU.format(""), "SPDX-License-Identifier: GPL-3.0-or-later"],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License", _GNU.format("Lesser "), "SPDX-License-Identifier: LGPL-2.1-only"],
    "agpl": ["Licensed under the GNU Affero General Public License, version 3", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License", _GNU.format("Affero "), "SPDX-License-Identifier: AGPL-3.0-or-later"],
    "bsd": ["Released under the BSD 3-Clause License", "Redistribution and use in source and binary forms, with or without modification, are permitted", "SPDX-License-Identifier: BSD-3-Clause"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0", "SPDX-License-Identifier: MPL-2.0"],
    "epl": ["Licensed under the Eclipse Public License, version 2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0", "SPDX-License-Identifier: EPL-2.0"],
    "isc": ["Released under the ISC License", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "SPDX-License-Identifier: ISC"],
    "unlicense": ["Released under the Unlicense (unlicense.org)", "This is free and unencumbered software released into the public domain", "SPDX-License-Identifier: Unlicense"],
    "cc0": ["Licensed under CC0 1.0", "This work is dedicated to the public domain under the CC0 1.0 Universal Public Domain Dedication", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work", "SPDX-License-Identifier: CC0-1.0"],
    "cc_by": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc_by_sa": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc_by_nc": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
}
FAMILIES = ["unknown", *NOTICES]
LETTERS = np.frombuffer(bytes(range(256)).lower(), np.uint8)
OUTSIDE = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
BUCKETS = 1 << 15
TRAINING_TEXTS, TRAINING_PARAGRAPHS = 1000, 6000  # bounds of the sample of ordinary text
VARIANTS = 80  # altered copies of each notice
LEAST_CHANCE, LEAST_LIKENESS = 0.5, 0.6
FOUND = "doc_id long, start_byte long, paragraph string, family string, score double, likeness double"


def paragraphs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which paragraphs start, and at which their lines do, each with the total length."""
    stop = np.isin(data[:-1], np.frombuffer(b".!?", np.uint8)) & np.isin(data[1:], np.frombuffer(b" \t\r\n", np.uint8))
    lines = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
    # Lines without a word, such as the bare marks of a comment, are blank.
    words = np.concatenate([[0], np.cumsum(~OUTSIDE[data])])[lines]
    blank = np.flatnonzero(np.diff(words) == 0)
    whole = np.unique(np.concatenate([offsets, np.flatnonzero(stop) + 1, lines[blank], lines[blank + 1]]))
    return whole, np.union1d(whole, lines)


def features(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of every paragraph's runs of one to three words, and the paragraph of each."""
    data = LETTERS[data]
    starts, ends, rows = word_spans(data, cuts, OUTSIDE)
    words = span_hashes(data, starts, ends)
    owner = np.repeat(np.arange(len(cuts) - 1), np.diff(rows))
    buckets, owners, run = [], [], np.zeros(len(words), np.uint64)
    for n in range(3):
        run = mixed(run[: len(words) - n] * np.uint64(31) + words[n:])
        whole = owner[: len(run)] == owner[n:]
        buckets.append((run[whole] % np.uint64(BUCKETS)).astype(np.int64))
        owners.append(owner[n:][whole])
    return np.concatenate(buckets), np.concatenate(owners)


def _scores(weights: np.ndarray, buckets: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    size = np.sqrt(np.maximum(np.bincount(owner, minlength=n), 1))
    return np.stack([np.bincount(owner, w[buckets], n) / size for w in weights], 1)


def _chances(scores: np.ndarray) -> np.ndarray:
    z = np.exp(scores - scores.max(1, keepdims=True))
    return z / z.sum(1, keepdims=True)


def _pairs(text: str) -> set[tuple[str, str]]:
    words = re.findall(r"[^\W\d_]+", text.lower())
    return set(zip(words, words[1:]))


def likeness(text: str, family: str) -> float:
    """Largest share of the word pairs of one of the family's notices that the text holds."""
    own = _pairs(text)
    return max(len(own & pairs) / len(pairs) for pairs in map(_pairs, NOTICES[family]) if pairs)


def _altered(notice: str, rng: np.random.Generator) -> str:
    """The notice with another version number, a few words lost and a few around it."""
    words = re.sub(r"\d+", lambda _: str(rng.integers(1, 10)), notice).split()
    if len(words) > 8:
        words = [w for w in words if rng.random() > 0.08]
    return " ".join([*["this", "file", "is", "code"][: rng.integers(0, 3)], *words])


def train(ordinary: list[str], seed: int = 5) -> np.ndarray:
    """Weights of each family per bucket, with the calibrating temperature worked in."""
    rng = np.random.default_rng(seed)
    rows = [(_altered(n, rng), FAMILIES.index(f)) for f, notices in NOTICES.items() for n in notices for _ in range(VARIANTS)]
    rows += [(t, 0) for t in ordinary if all(likeness(t, f) < LEAST_LIKENESS for f in NOTICES)]
    rows += [(t, 0) for t in ("all rights reserved", "the general public may use the version", "a driving license is needed", "the film was released under the name of his brother") for _ in range(20)]
    rows = [rows[i] for i in rng.permutation(len(rows))]
    data, offsets = flat_text(pa.array([t + "\n" for t, _ in rows]))
    buckets, owner = features(data, offsets)
    label, held = np.array([y for _, y in rows]), np.arange(len(rows)) % 4 == 0
    size = np.sqrt(np.maximum(np.bincount(owner, minlength=len(rows)), 1))
    weights, squares = np.zeros((len(FAMILIES), BUCKETS)), np.full((len(FAMILIES), BUCKETS), 1e-6)
    truth = np.eye(len(FAMILIES))[label]
    for _ in range(60):
        error = (_chances(_scores(weights, buckets, owner, len(rows))) - truth) / size[:, None]
        error[held] = 0
        for k in range(len(FAMILIES)):
            slope = np.bincount(buckets, error[owner, k], BUCKETS) / len(rows) + 1e-6 * weights[k]
            squares[k] += slope**2
            weights[k] -= 0.3 * slope / np.sqrt(squares[k])
    scores = _scores(weights, buckets, owner, len(rows))[held]
    loss = lambda t: -np.log(_chances(scores * t)[np.arange(len(scores)), label[held]] + 1e-12).mean()
    return weights * min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0), key=loss)


def _notices(data: np.ndarray, cuts: np.ndarray, weights: np.ndarray):
    """Start, text, family, probability and likeness of the pieces that are notices."""
    chance = _chances(_scores(weights, *features(data, cuts), len(cuts) - 1))
    best = chance.argmax(1)
    for i in np.flatnonzero((best > 0) & (chance.max(1) >= LEAST_CHANCE)).tolist():
        text, family = data[cuts[i] : cuts[i + 1]].tobytes().decode(), FAMILIES[best[i]]
        like = likeness(text, family)
        if like >= LEAST_LIKENESS:
            yield int(cuts[i]), text.strip(), family, float(chance[i, best[i]]), like


def _classify(shared):
    def run(batches):
        weights = shared.value
        for rows in bounded(batches, most=1 << 20):
            data, offsets = flat_text(rows.column("text"))
            whole, lines = paragraphs(data, offsets)
            found = defaultdict(list)
            for notice in _notices(data, lines, weights):
                found[int(np.searchsorted(whole, notice[0], "right")) - 1, notice[2]].append(notice)
            for notice in _notices(data, whole, weights):
                key = int(np.searchsorted(whole, notice[0])), notice[2]
                if notice[4] > max((n[4] for n in found[key]), default=0):
                    found[key] = [notice]
            out = []
            for start, *notice in sorted(n for notices in found.values() for n in notices):
                row = int(np.searchsorted(offsets, start, "right")) - 1
                out.append((rows.column("doc_id")[row].as_py(), int(start - offsets[row]), *notice))
            types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64(), pa.float64())
            columns = zip(*out, strict=True) if out else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [c.split()[0] for c in FOUND.split(", ")])

    return run


def find_licences(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per licence notice: its document, place, text, family, probability and likeness."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sample = distinct_texts(docs, TRAINING_TEXTS)
    # Whole paragraphs only: a single line of a wrapped notice would pass for ordinary text.
    pieces = sample.select(F.explode(F.split("text", r"\n[\W_]*\n|(?<=[.!?])\s")).alias("p")).where(F.length("p") > 3)
    ordinary = [r.p for r in pieces.orderBy(F.xxhash64("p")).limit(TRAINING_PARAGRAPHS).collect()]
    return docs.mapInArrow(_classify(spark.sparkContext.broadcast(train(ordinary))), FOUND)
