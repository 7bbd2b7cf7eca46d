"""License notices in documents: which, where, and how much of each notice is there.

Every notice leaves a few fingerprints, chosen by winnowing its q-grams, in
an inverted index. Texts that share one are aligned with the notice around
the shared place, which gives the matched span and coverage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.passages import GramIndex, fold, grams, locate
from marketbars.llm.tables import read_table

# SPDX identifiers and the wording by which texts usually declare each license.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, "
                     "are permitted provided that the following conditions are met"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """The places of the least hash of every `window` in a row."""
    if len(hashes) <= window:
        return np.array([hashes.argmin()]) if len(hashes) else np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


class Notices:
    def __init__(self, notices: list[tuple[str, str]], q: int, window: int, coverage: float):
        folded = [(name, fold(text)[0]) for name, text in notices]
        self.notices = [(name, codes) for name, codes in folded if len(codes) >= q]
        self.q, self.coverage = q, coverage
        self.grams = [grams(codes, q) for _, codes in self.notices]
        edits = [max(e for e in range(len(c) + 1) if 1 - e / len(c) >= coverage) for _, c in self.notices]
        # An edit spoils at most q of a notice's q-grams, so a match still has this many of them.
        self.needed = [len(h) - q * e for h, e in zip(self.grams, edits)]
        places = [winnow(h, window) for h in self.grams]
        self.index = GramIndex([h[p] for h, p in zip(self.grams, places)], places)

    def find(self, text: str) -> list[dict]:
        codes, places = fold(text)
        hashes = grams(codes, self.q)
        owner, inside, at = self.index.hits(hashes)
        found = []
        slack = {k: int(len(self.notices[k][1]) * (1 - self.coverage)) + 1 for k in set(owner.tolist())}
        tried: dict[int, int] = {}
        for diagonal, k in sorted(zip((at - inside).tolist(), owner.tolist())):
            if diagonal - tried.get(k, -1 << 60) <= slack[k]:
                continue  # the alignment around the last place covered this one
            tried[k] = diagonal
            name, pattern = self.notices[k]
            near = hashes[max(0, diagonal - 2 * slack[k]):diagonal + len(pattern) + 2 * slack[k] + 1]
            if np.isin(self.grams[k], near).sum() < self.needed[k]:
                continue
            edits, start, end = locate(pattern, codes, diagonal, 2 * slack[k])
            covered = 1 - edits / len(pattern)
            if covered >= self.coverage:
                found.append((-covered, -len(pattern), start, end, name))
        kept: list[tuple] = []
        for match in sorted(found):  # similar notices match at one place: the best one counts
            if all(match[3] <= m[2] or match[2] >= m[3] for m in kept):
                kept.append(match)
        return [{"license": name, "coverage": -covered, "start": int(places[start]), "end": int(places[end - 1]) + 1}
                for covered, _, start, end, name in sorted(kept, key=lambda m: m[2])]


def find_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, id_col: str = "doc_id",
                 text_col: str = "text", coverage: float = 0.9, q: int = 8, window: int = 4) -> DataFrame:
    """One row per license notice in a document: `doc_id`, `license`, `coverage`, `start`, `end`.

    `coverage` is the share of the notice that the span has, in order; case
    and punctuation do not count. Where several notices match at one place,
    the best covered, then the longest one counts. Null and empty texts
    have none, and notices of fewer than `q` characters are never found. Rows that repeat a document are reported for each.
    """
    @F.pandas_udf("array<struct<license:string,coverage:double,start:long,end:long>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = Notices(notices, q, window, coverage)
        for batch in batches:
            yield pd.Series([known.find(t) for t in batch])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.select("doc_id", F.explode(find("text")).alias("m")).select("doc_id", "m.*")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return find_notices(read_table(spark, data_dir, "documents"))
