"""Benchmark passages in documents, found by shared character q-grams and confirmed by alignment.

A passage copied with at most e edits still shares all but q * e of its
q-grams with the copy, and they lie within e diagonals of each other.
Diagonals are therefore counted in overlapping bands; only bands that reach
this bound can hold a copy, and a banded alignment confirms each.

A passage that repeats itself shares its q-grams with a repetitive text on
nearly every diagonal. For such passages the q-grams of a stretch of text are
counted on all diagonals at once, which bounds the count in any band.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.passages import GramIndex, fold, grams, locate
from marketbars.llm.tables import read_table

MATCH = ["item_id", "start", "end", "edits"]
MOST_REPEATS = 64  # of one q-gram in a passage whose diagonals are told apart
HITS_AT_ONCE = 1 << 21


class Passages:
    """Finds folded passages in texts, each with at most `error` edits per character.

    `items` holds each passage's id, its text and how often to report it.
    """

    def __init__(self, items: list[tuple[int, str, int]], q: int, error: float):
        folded = [(i, fold(text.strip())[0], times) for i, text, times in items]
        self.items = [item for item in folded if len(item[1]) >= q]
        self.q = q
        lengths = np.array([len(c) for _, c, _ in self.items], np.int64)
        # Never so many edits that a copy could share no q-gram.
        self.edits = np.minimum((lengths * error).astype(np.int64), (lengths - q) // q)
        self.needed = lengths - q + 1 - q * self.edits
        hashes = [grams(c, q) for _, c, _ in self.items]
        self.repetitive = {k: np.unique(h) for k, h in enumerate(hashes)
                           if np.unique(h, return_counts=True)[1].max() > MOST_REPEATS}
        told_apart = [h[:0] if k in self.repetitive else h for k, h in enumerate(hashes)]
        self.index = GramIndex(told_apart, [np.arange(len(h)) for h in told_apart])

    def bands(self, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Item and middle diagonal of each band that shares enough q-grams with the item."""
        counted = []
        for item, inside, at in self.index.hits_in_parts(hashes, HITS_AT_ONCE):
            # Bands of twice the width, one starting at every width: any `width` diagonals lie in one.
            band = (at - inside + (1 << 20)) // (self.edits[item] + 1)
            counted.append(np.unique(np.concatenate([item << 40 | band, item << 40 | band - 1]), return_counts=True))
        bands, counts = counted[0]
        if len(counted) > 1:
            bands, place = np.unique(np.concatenate([b for b, _ in counted]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([n for _, n in counted]))
        reached = bands[counts >= self.needed[bands >> 40]]
        for item, band in zip((reached >> 40).tolist(), (reached & (1 << 40) - 1).tolist()):
            yield item, (band + 1) * (int(self.edits[item]) + 1) - (1 << 20)

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """`item_id`, `start`, `end` and `edits` of each passage in `text`.

        Of a passage that repeats itself, copies that mostly overlap count once.
        """
        codes, places = fold(text)
        hashes = grams(codes, self.q)
        found = []

        def confirm(item: int, middle: int) -> int:
            """Keep the copy around a diagonal, if there is one; returns where it ends, or 0."""
            item_id, pattern, _ = self.items[item]
            slack = int(self.edits[item])
            edits, start, end = locate(pattern, codes, middle, 2 * slack + 1)
            if edits > slack:
                return 0
            found.append((item, item_id, int(places[start]), int(places[end - 1]) + 1, edits))
            return end

        for item, middle in self.bands(hashes):
            confirm(item, middle)
        for item, known in self.repetitive.items():
            width, size = int(self.edits[item]) + 1, len(self.items[item][1])
            shared = np.concatenate([[0], np.cumsum(np.isin(hashes, known))])
            first = np.arange(-width, len(hashes), width)
            low, high = (np.clip(x, 0, len(hashes)) for x in (first, first + 2 * width + size))
            end = 0
            for start in first[shared[high] - shared[low] >= self.needed[item]].tolist():
                if start >= end - width:
                    end = confirm(item, start + width) or end
        best: dict[tuple[int, int], tuple] = {}
        for match in sorted(found, key=lambda m: m[4]):  # overlapping bands find a passage twice
            best.setdefault((match[0], match[3]), match)
        return sorted(match[1:] for match in best.values() for _ in range(self.items[match[0]][2]))


def finder(items: Broadcast, q: int, error: float):
    """A function from texts to the passages of `items` in them."""
    @F.pandas_udf("array<struct<item_id:long,start:long,end:long,edits:int>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        passages = Passages(items.value, q, error)
        for batch in batches:
            yield pd.Series([[dict(zip(MATCH, m)) for m in passages.find(text)] for text in batch])

    return find


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  q: int = 10, error: float = 0.08, block_chars: int = 4_000_000) -> DataFrame:
    """One row per benchmark passage in a document: `doc_id`, `item_id`, `start`, `end`, `edits`.

    Letters and digits count, in lower case; all else separates words.
    `benchmark` has `item_id` and `text`. It is sent to the executors in
    blocks of about `block_chars` characters, each matched against all
    documents. Null texts and passages of fewer than `q` characters match
    nothing. Rows that repeat a document or an item are reported for each.
    """
    items = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("item_id").cast("long").alias("item_id"), "text").groupBy("item_id", "text").agg(
            F.count(F.lit(1)).alias("times"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_chars))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(sorted(map(tuple, rows)))

        matches = texts.select("doc_id", F.explode(finder(shared, q, error)("text")).alias("m")).select("doc_id", "m.*")
        found = matches if found is None else found.unionByName(matches)
    return found


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage that a document contains."""
    return find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
