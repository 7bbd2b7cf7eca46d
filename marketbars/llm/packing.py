"""Best-fit packing: documents into training sequences with little room left over.

Documents become pieces no longer than a sequence. Pieces are dealt by a
hash into groups of a bounded size, each a fair sample of all lengths, and
each group is packed longest piece first into the fullest sequence that
still takes it.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.encoding import ID_BYTES, encoder
from marketbars.llm.tables import read_table, written

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


class OpenBins:
    """A segment tree over remaining capacities: which of them have an open bin."""

    def __init__(self, capacity: int):
        self.half = 1 << capacity.bit_length()
        self.tree = [False] * (2 * self.half)
        self.bins: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int) -> None:
        node = self.half + room
        self.tree[node] = bool(self.bins[room])
        while node > 1:
            node //= 2
            self.tree[node] = self.tree[2 * node] or self.tree[2 * node + 1]

    def put(self, room: int, found: tuple[int, int]) -> None:
        self.bins[room].append(found)
        if len(self.bins[room]) == 1:
            self._mark(room)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room of at least `length`."""
        node = self.half + length
        while not self.tree[node]:
            while node & 1:  # the right child: nothing larger under this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.half:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        found = self.bins[node - self.half].pop()
        if not self.bins[node - self.half]:
            self._mark(node - self.half)
        return found


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset of each length, given longest first."""
    bins, offsets, opened, free = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0, OpenBins(capacity)
    for i, length in enumerate(lengths.tolist()):
        at, used = free.take(length) or (opened, 0)
        opened += at == opened
        bins[i], offsets[i] = at, used
        if used + length < capacity:
            free.put(capacity - used - length, (at, used + length))
    return bins, offsets


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode texts, each with an end id, and cut those longer than `capacity`.

    All pieces of a cut document are full except, perhaps, its first.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = encoder(tokenizer_path), np.array([end_id], ID_BYTES).tobytes()
        for batch in batches:
            for first in range(0, len(batch), 200):
                some, rows = batch.slice(first, 200), []
                for doc_id, ids in zip(some["id"].to_pylist(), words.encode(some["text"].to_pylist())):
                    ids += end
                    size = len(ids) // 4
                    edges = [0, *range((size - 1) % capacity + 1, size + 1, capacity)]
                    rows += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                             for k, (a, b) in enumerate(zip(edges, edges[1:]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), layout.types)], schema=layout)

    layout = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64())])
    return docs.select(F.col(id_col).cast("long").alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInArrow(cut, PIECE)


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, group_pieces: int = 200_000,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document, with its `sequence_id` and `offset` there.

    Sequences hold at most `capacity` tokens, without gaps. A null text
    counts as empty and takes one token, its end id. Rows that repeat an id
    are packed one by one. Groups hold about `group_pieces` pieces, so no
    task grows with the corpus, and each leaves at most a few sequences
    short. An empty table gives no rows; other columns are ignored.
    """
    pieces = written(cut_documents(docs, tokenizer_path, capacity, 0, id_col, text_col), "packing")
    groups = max(1, math.ceil(pieces.count() / group_pieces))

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=[False, True, True, True])
        bins, offsets = best_fit(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=bins * groups + group["bucket"], offset=offsets).drop(columns="bucket")

    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))
    return dealt.groupBy("bucket").applyInPandas(fill, f"{PIECE}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(read_table(spark, data_dir, "documents"), tokenizer)
