"""Licences of files: header lines and licence files matched to templates, then inherited.

Every line of a file, every run of a few lines and the file as a whole are compared with licence
texts and notices by the cosine of their TF-IDF vectors, word frequencies counted over all files.
An SPDX line names its licence itself. A file without a licence of its own gets that of the
nearest directory above it that holds a licence file.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from importlib.resources import files as resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm import textblocks as tb
from rivulet.llm.workspace import Workspace

#: Notices by which files name their licence, in a line or in a header of several lines.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    ("Apache-2.0", "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
                   "agreements. See the NOTICE file distributed with this work for additional information regarding "
                   "copyright ownership. The ASF licenses this file to You under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to "
                     "endorse or promote products derived from this software without specific prior written permission."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    *((name, f"{what} is free software{mark} you can redistribute it and/or modify it under the terms of the GNU {kind} "
             f"as published by the Free Software Foundation, either version {version} of the License, or (at your "
             "option) any later version.")
      for what, mark in (("This program", ":"), ("This library", ";"))
      for name, kind, version in (
          ("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
          ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-3.0", "Lesser General Public License", "3"),
          ("AGPL-3.0", "Affero General Public License", "3"))),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
)
#: Notices that stand in files of several licences, and count only where no other template matches: the later, the weaker.
GENERIC = (
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("proprietary", "All rights reserved."),
)
#: Lines that a wrapped notice may have.
RUN_LINES = 16
#: Templates of more words are compared with whole files only.
NOTICE_WORDS = 120

_ID = r"\(*[a-z0-9]+(?:[.:-][a-z0-9]+)*\+?\)*"
#: The licence expression of an SPDX line.
SPDX = rf"(?i)SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:and|or|with)[ \t]+{_ID})*)"

#: Runs of ASCII letters and digits and of characters beyond ASCII are words.
BREAKS = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
NEWLINE = 0x0A


def template_words(text: str) -> Counter:
    block = next(tb.blocks(pa.array([text])))
    starts, ends, _ = tb.word_bounds(block, BREAKS)
    return Counter(tb.word_hashes(block, starts, ends, lower=True).tolist())


def license_texts() -> tuple[tuple[str, str], ...]:
    """Names and full texts of the licences kept beside this module."""
    found = resources("rivulet.llm").joinpath("license_texts").iterdir()
    return tuple(sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in found if f.name.endswith(".txt")))


def document_frequencies(files: DataFrame, keys: np.ndarray) -> tuple[dict[int, int], int]:
    """In how many files each word of the templates occurs, and the number of files."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, files_read = np.zeros(len(keys), np.int64), 0
        for batch in batches:
            for block in tb.blocks(batch.column(0)):
                starts, ends, before = tb.word_bounds(block, BREAKS)
                words = tb.word_hashes(block, starts, ends, lower=True)
                at = np.minimum(np.searchsorted(keys, words), len(keys) - 1)
                hit = np.flatnonzero(keys[at] == words)
                file = np.searchsorted(before, hit, "right") - 1
                total += np.bincount(np.unique(file * len(keys) + at[hit]) % len(keys), minlength=len(keys))
                files_read += len(block)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(np.arange(len(keys)), -1)),
                                          pa.array(np.append(total, files_read))], names=["word", "n"])

    rows = files.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = {r.word: r.n for r in rows}
    return {int(k): counts.get(i, 0) for i, k in enumerate(keys)}, counts.get(-1, 0)


class Matcher:
    """Cosine of word lists with every template. The last ``generic`` templates are generic notices."""

    def __init__(self, templates: tuple[tuple[str, str], ...], generic: int, frequencies: dict[int, int], files: int):
        self.names = [name for name, _ in templates]
        self.ids = {name.lower(): name for name in self.names}
        #: A licence ranks above all generic notices.
        self.ranks = np.minimum(0, len(templates) - generic - 1 - np.arange(len(templates)))
        self.keys = np.array(sorted(frequencies), np.uint64)
        # The last weight is that of words in no template.
        self.idf = np.log((1 + files) / (1 + np.array([*(frequencies[int(k)] for k in self.keys), 0]))) + 1
        self.vectors = np.zeros((len(self.idf), len(templates)))
        sizes = []
        for i, (_, text) in enumerate(templates):
            words = template_words(text)
            at = np.searchsorted(self.keys, np.array(list(words), np.uint64))
            self.vectors[at, i] = np.array(list(words.values())) * self.idf[at]
            sizes.append(words.total())
        self.vectors *= self.idf[:, None] / np.sqrt((self.vectors ** 2).sum(0))
        self.short = np.flatnonzero(np.array(sizes) <= NOTICE_WORDS)
        self.short_vectors = np.ascontiguousarray(self.vectors[:, self.short])
        self.in_short = self.short_vectors.any(1)

    def places(self, words: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, words), len(self.keys) - 1)
        return np.where(self.keys[at] == words, at, len(self.keys))

    def best(self, words: np.ndarray, least: float) -> tuple[int, float, str | None]:
        """Rank, cosine and name of the best template, (-99, 0, None) if none reaches ``least``."""
        words, n = np.unique(words, return_counts=True)
        at = self.places(words)
        scores = n @ self.vectors[at] / np.sqrt(((n * self.idf[at]) ** 2).sum())
        return max(((int(self.ranks[i]), float(scores[i]), self.names[i]) for i in np.flatnonzero(scores >= least)),
                   default=NOTHING)

    def likely_runs(self, at: np.ndarray, line: np.ndarray, file: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
        """First and last line (exclusive) of the runs that may reach ``least`` with a short template.
        Words ``line[i]`` to ``line[i + 1]`` are line ``i``, of file ``file[i]``."""
        hit = np.flatnonzero(self.in_short[at])
        sums = np.zeros((len(hit) + 1, len(self.short)))
        np.cumsum(self.short_vectors[at[hit]], axis=0, out=sums[1:])
        dots = sums[np.searchsorted(hit, line)]
        squares = np.concatenate(([0.0], np.cumsum(self.idf[at] ** 2)))[line]
        for k in range(1, min(RUN_LINES, len(file)) + 1):
            # A repeated word adds its square to the length, so the cosine is at most this.
            most = (dots[k:] - dots[:-k]).max(1) / np.sqrt(squares[k:] - squares[:-k])
            for i in np.flatnonzero((most >= least - 1e-6) & (file[k - 1:] == file[:len(file) - k + 1])):
                yield int(i), int(i) + k


NOTHING = (-99, 0.0, None)


def own_licenses(files: DataFrame, matcher: Matcher, least: float) -> DataFrame:
    """``path``, ``license``, ``score`` and ``rank`` of the best match of each file, null if below ``least``."""
    shared = files.sparkSession.sparkContext.broadcast(matcher)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            named = batch.column("spdx").to_pylist()
            for block in tb.blocks(batch.column("text")):
                starts, ends, before = tb.word_bounds(block, BREAKS)
                words = tb.word_hashes(block, starts, ends, lower=True)
                found = [m.best(words[a:b], least) if a < b else NOTHING for a, b in zip(before[:-1], before[1:])]
                breaks = np.union1d(np.flatnonzero(block.data == NEWLINE), block.offsets)
                line = np.unique(np.concatenate(([0], np.searchsorted(starts, breaks), [len(starts)])))
                file = np.searchsorted(before, line[:-1], "right") - 1
                for a, b in m.likely_runs(m.places(words), line, file, least) if len(words) else ():
                    found[file[a]] = max(found[file[a]], m.best(words[line[a]:line[b]], least), key=lambda x: x[:2])
                for i, name in enumerate(named[block.first:block.first + len(block)]):
                    if name and name.lower() not in ("none", "noassertion"):
                        found[i] = (1, 1.0, m.ids.get(name.lower(), name))
                rank, score, name = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("path").slice(block.first, len(block)), pa.array(name, pa.string()),
                     pa.array(score, pa.float64()), pa.array(rank, pa.int32())], names=["path", "license", "score", "rank"])

    # Whether later versions are allowed is not told apart.
    spdx = F.regexp_replace(F.regexp_extract("text", SPDX, 1), r"(?i)-only\b|-or-later\b|\+", "")
    return files.select("path", "text", spdx.alias("spdx")).mapInArrow(
        match, "path string, license string, score double, rank int")


def scan_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text", least: float = 0.8,
                  license_files: str = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$",
                  templates: tuple[tuple[str, str], ...] | None = None,
                  generic: tuple[tuple[str, str], ...] = GENERIC) -> DataFrame:
    """The licence of every file.

    Returns ``path``, ``license`` (null if none is known), ``score`` (cosine of the best match, 1
    for an SPDX line, 0 if nothing reaches ``least``) and ``origin`` (``own``, ``inherited`` or ``none``), one row per input
    row. Directories are separated by ``/``. A directory with several licence files takes the
    best match, ties by name. ``templates`` are the full texts and notices by default; those of
    ``generic`` count only where none of them matches. Files without a path inherit nothing; null texts have no licence of
    their own. Other columns are ignored. An empty table gives an empty result.
    """
    work = Workspace(files.sparkSession, "licenses")
    files = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    templates = (*(license_texts() + NOTICES if templates is None else templates), *generic)
    keys = np.array(sorted({w for _, text in templates for w in template_words(text)}), np.uint64)
    matcher = Matcher(templates, len(generic), *document_frequencies(files, keys))
    own = work.stored(own_licenses(files, matcher, least).withColumn(
        "directory", F.regexp_extract("path", r"(?s)^(.*)/[^/]*$", 1)), "own")
    granted = own.where(F.col("path").rlike(license_files) & F.col("license").isNotNull()).groupBy(
        F.col("directory").alias("above")).agg(F.max(F.struct("rank", "score", "license")).alias("granted"))
    # Directories, not files, look for their ancestors.
    asking = own.where("license IS NULL AND path IS NOT NULL").select("directory").distinct()
    parts = F.split("directory", "/")
    depth = F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth")
    ancestors = asking.select("directory", depth).withColumn("above", F.array_join(F.slice(parts, 1, F.col("depth")), "/"))
    inherited = ancestors.join(granted, "above").groupBy("directory").agg(
        F.max(F.struct("depth", "granted.license")).alias("nearest")).select("directory", F.col("nearest.license").alias("from_above"))
    origin = F.when(F.col("license").isNotNull(), "own").when(F.col("from_above").isNotNull(), "inherited").otherwise("none")
    return own.join(inherited, "directory", "left").withColumn(
        "from_above", F.when(F.col("path").isNotNull(), F.col("from_above"))).select(
        "path", F.coalesce("license", "from_above").alias("license"), "score", origin.alias("origin"))
