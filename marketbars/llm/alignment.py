"""Aligning the tokens of two tokenizers over the same texts.

Where a token of both ends at the same byte, both token sequences can be
cut. Each stretch between two such cuts is a group: the least runs of
tokens that cover the same bytes. Cuts are found by halving: every round
looks for a common end near the middle of each open stretch and splits it
there, until no stretch has one inside.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.encoding import WordEncoder, byte_letters
from marketbars.llm.tables import read_table, written

BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, block long, links binary"
RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
          "groups_sha256 string")


def common_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The places in `a` of the values that `b` holds too. Both rise and end alike."""
    if not len(a):
        return np.zeros(0, np.int64)
    cuts = [np.array([len(a) - 1])]
    low, high = np.array([0]), np.array([len(a) - 1])  # open stretches: the ends `low` to `high` - 1 of `a`
    while len(low):
        middle, away = (low + high) // 2, 0
        cut = np.full(len(low), -1)
        searching = np.flatnonzero(low < high)
        while len(searching):  # bisect for the end in the middle, then for its neighbours on both sides
            for at in (middle[searching] + away, middle[searching] - away):
                inside = (at >= low[searching]) & (at < high[searching]) & (cut[searching] < 0)
                at, where = at[inside], searching[inside]
                shared = b[np.searchsorted(b, a[at])] == a[at]
                cut[where[shared]] = at[shared]
            away += 1
            open_ = (cut[searching] < 0) & ((middle[searching] - away >= low[searching])
                                            | (middle[searching] + away < high[searching]))
            searching = searching[open_]
        split = cut >= 0
        cuts.append(cut[split])
        low, high = np.concatenate([low[split], cut[split] + 1]), np.concatenate([cut[split], high[split]])
    return np.sort(np.concatenate(cuts))


class Tokenizers:
    """Both tokenizers, with the bytes and the decimal form of each of their ids."""

    def __init__(self, a_path: str, b_path: str):
        self.a = WordEncoder(a_path)
        self.a.library.encode_special_tokens = True  # their strings are plain text here
        self.a.special = []
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        letters = {letter: byte for byte, letter in byte_letters().items()}
        size = self.a.library.get_vocab_size()
        entries = [self.a.library.id_to_token(i) or "" for i in range(size)]
        self.a_bytes = [bytes(letters.get(c, 0) for c in entry) for entry in entries]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(m[1], 16)]) if (m := BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode()
                        for p in pieces]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in x]) for x in (self.a_bytes, self.b_bytes))
        self.names = [str(i) for i in range(max(size, len(pieces)))]

    def encode(self, texts: list[str | None]) -> Iterator[tuple[list[int], list[int]]]:
        """The ids of each text under both; none where one of them does not reproduce the text."""
        b_ids = self.b.encode([t or "" for t in texts], num_threads=1)
        for text, a, b in zip(texts, self.a.encode([f" {t}" if t else "" for t in texts]), b_ids):
            a, whole = np.frombuffer(a, np.uint32).tolist(), f" {text}".encode()
            same = text and whole == b"".join(map(self.a_bytes.__getitem__, a)) \
                and whole == b"".join(map(self.b_bytes.__getitem__, b))
            yield (a, b) if same else ([], [])

    def align(self, texts: list[str | None]) -> Iterator[tuple]:
        """For each text the numbers of tokens, groups and links, the digest of its groups, and its links as id pairs."""
        a_ids, b_ids = zip(*self.encode(texts))
        # One search for all texts: the end of each is a cut like any other.
        a, b = (np.fromiter((i for ids in x for i in ids), np.int64) for x in (a_ids, b_ids))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        a_cuts = common_ends(a_ends, b_ends)
        b_cuts = np.searchsorted(b_ends, a_ends[a_cuts])
        links = b[b_cuts] << 32 | a[a_cuts]
        last = np.searchsorted(a_cuts, np.cumsum([len(ids) for ids in a_ids]))
        a_text, b_text = ([self.names[i] for ids in x for i in ids] for x in (a_ids, b_ids))
        groups, i, j = [], 0, 0
        for end_a, end_b in zip((a_cuts + 1).tolist(), (b_cuts + 1).tolist()):
            groups.append(f"{','.join(a_text[i:end_a])}|{','.join(b_text[j:end_b])}")
            i, j = end_a, end_b
        first = 0
        for a_found, b_found, end in zip(a_ids, b_ids, last.tolist()):
            digest = hashlib.sha256(";".join(groups[first:end]).encode()).hexdigest() if a_found else ""
            yield len(a_found), len(b_found), end - first, end - first, digest, links[first:end]
            first = end


@functools.lru_cache(maxsize=1)
def tokenizers(a_path: str, b_path: str) -> Tokenizers:
    """Both tokenizers for all tasks of a worker."""
    return Tokenizers(a_path, b_path)


def pack_links(links: np.ndarray) -> bytes:
    """Sorted links as their distinct pairs, 4 bytes for each id, and how often each occurs."""
    pairs, counts = np.unique(links, return_counts=True)
    return np.concatenate([pairs.view(np.uint32), counts.astype(np.uint32)]).tobytes()


def unpack_links(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    found = np.frombuffer(packed, np.uint32)
    cut = len(found) * 2 // 3
    return found[:cut].view(np.int64), found[cut:].astype(np.int64)


def align_tokens(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text",
                 block_links: int = 2_000_000) -> DataFrame:
    """One row per row of `docs`: tokens, groups and links of its text under tokenizers A and B.

    A is a byte-level tokenizer file, which reads the text after a space; B
    is a sentencepiece file. A link joins the two tokens that end at a cut.
    `n_best` counts the links whose pair is the corpus's most frequent one
    for its B id, ties included; `count_sum` adds up how often each link's
    pair occurs in the corpus. Null and empty texts, and texts that a
    tokenizer does not reproduce, have no tokens. Rows that repeat an id are
    counted one by one; other columns are ignored.

    Pairs are counted in blocks of about `block_links` different links. A
    block fetches the figures of its own pairs, so no task holds them all.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, block, size = tokenizers(a_path, b_path), TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for start in range(0, len(batch), 200):
                some, rows = batch.slice(start, 200), []
                for *counts, links in both.align(some["text"].to_pylist()):
                    packed = pack_links(links) if len(links) else b""
                    if size > block_links:
                        block, size = block + 1, 0
                    size += len(packed) // 12
                    rows.append((*counts, block, packed))
                yield pa.RecordBatch.from_arrays([some["doc_id"], *map(pa.array, zip(*rows))], names)

    names = [c.split()[0] for c in ALIGNED.split(", ")]
    aligned = written(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
                      .mapInArrow(run, ALIGNED), "aligned")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch["block"].to_numpy()
            for block in np.unique(blocks):
                packed = [unpack_links(v.as_py()) for v in batch["links"].filter(pa.array(blocks == block))]
                pairs, at = np.unique(np.concatenate([p for p, _ in packed]), return_inverse=True)
                n = np.bincount(at, np.concatenate([c for _, c in packed]), len(pairs)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), block)), pa.array(pairs), pa.array(n)],
                                                 ["block", "pair", "n"])

    used = written(aligned.where("n_links > 0").select("block", "links").mapInArrow(
        count, "block long, pair long, n long").groupBy("block", "pair").agg(F.sum("n").alias("n")), "block-pairs")
    counts = written(used.groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    b_id = F.shiftright("pair", 32)
    highest = counts.groupBy(b_id.alias("b")).agg(F.max("n").alias("highest"))
    figures = counts.withColumn("b", b_id).join(highest, "b").select(
        "pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    fetched = used.select("block", "pair").join(figures, "pair")

    def add_up(block: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known["pair"].to_numpy())
        pairs, n, best = (known[c].to_numpy()[order] for c in ("pair", "n", "best"))
        rows = []
        for packed in block["links"]:
            mine, times = unpack_links(packed.as_py())
            at = np.searchsorted(pairs, mine)
            rows.append((int(times[best[at]].sum()), int((n[at] * times).sum())))
        n_best, count_sum = map(pa.array, zip(*rows))
        columns = {**{c: block[c] for c in block.column_names}, "n_best": n_best, "count_sum": count_sum}
        return pa.table({c.split()[0]: columns[c.split()[0]] for c in RESULT.split(", ")})

    return aligned.groupBy("block").cogroup(fetched.groupBy("block")).applyInArrow(add_up, RESULT)


def document_alignments(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The tokens of every document under a byte-level and a piece tokenizer, aligned."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                        os.path.join(folder, "piece_bpe_32k.model"))
