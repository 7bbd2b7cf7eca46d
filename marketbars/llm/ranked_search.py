"""Ranked search: the documents that match each of many queries best.

Only the queries' terms matter for a score, so a document comes down to how
often it holds each of them, and its length. Documents alike in both form a
class, which is scored once for all of them. A class is then opened only if
it is among the best of a query, smallest ids first.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.llm.tables import read_table, written

# ASCII letters (in lower case), digits and all bytes of other characters make terms; the rest are blanks.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


class Queries:
    """The terms of some queries, and which query holds which of them."""

    def __init__(self, rows: list[tuple[int | None, str | None]]):
        held: dict[int | None, set[bytes]] = {}
        for item_id, text in rows:
            held.setdefault(item_id, set()).update(terms((text or "").encode()))
        self.ids = list(held)
        self.numbers = {t: i for i, t in enumerate(sorted(set().union(*held.values())))}
        pairs = sorted((self.numbers[t], q) for q, found in enumerate(held.values()) for t in found)
        term, self.query = np.array(pairs, np.int64).reshape(-1, 2).T
        self.start = np.searchsorted(term, np.arange(len(self.numbers) + 1))


def count_terms(docs: DataFrame, queries, id_col: str, text_col: str) -> DataFrame:
    """`doc_id`, `n` (all terms of the text) and `vector`: the numbers of the query terms in it, then their counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = queries.value.numbers
        for batch in batches:
            sizes, vectors = [], []
            for text in batch["text"]:
                found = terms(text.as_py() or b"")
                known = sorted((numbers[t], n) for t, n in Counter(found).items() if t in numbers)
                sizes.append(len(found))
                vectors.append(np.array(known, np.uint32).reshape(-1, 2).T.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(vectors, pa.binary())], ["doc_id", "n", "vector"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text")) \
        .mapInArrow(count, "doc_id long, n long, vector binary")


def flat(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count of every entry of a batch of vectors."""
    halves = [np.frombuffer(v.as_buffer(), np.uint32).reshape(2, -1) for v in vectors]
    rows = np.repeat(np.arange(len(halves)), [h.shape[1] for h in halves])
    term, count = np.concatenate([np.zeros((2, 0), np.uint32), *halves], axis=1).astype(np.int64)
    return rows, term, count


def document_counts(vectors: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of `size` terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(flat(batch["vector"])[1], minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["term", "n"])

    found = vectors.select("vector").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    result = np.zeros(size, np.int64)
    for row in found.collect():  # one row for each term of the queries
        result[row["term"]] = row["n"]
    return result


def best_classes(classes: DataFrame, queries, weights: np.ndarray, top: int) -> DataFrame:
    """The `top` classes of each query that a task has met: `query`, `first` (a class's least id) and `score`."""
    def rank(found: list[tuple]) -> tuple[np.ndarray, ...]:
        query, first, score = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((first, -score, query))
        query = query[order]
        keep = np.arange(len(query)) - np.searchsorted(query, query) < top
        return query[keep], first[order][keep], score[order][keep]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, empty = queries.value, np.zeros(0, np.int64)
        best, least = (empty, empty, empty), np.ones(len(index.ids), np.int64)
        step = max(1, 4_000_000 // max(1, len(index.ids)))
        for batch in batches:
            for at in range(0, len(batch), step):
                some = batch.slice(at, step)
                rows, term, count = flat(some["vector"])
                m = some["m"].to_numpy()[rows]
                gain = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * m))
                # Every entry counts for all queries that hold its term.
                size = index.start[term + 1] - index.start[term]
                posting = np.repeat(index.start[term] - np.cumsum(size) + size, size) + np.arange(size.sum())
                cell = np.repeat(rows, size) * len(index.ids) + index.query[posting]
                # Sums stay far below 2^53, so doubles hold them exactly.
                total = np.bincount(cell, np.repeat(gain, size), len(some) * len(index.ids)).astype(np.int64)
                total = total.reshape(len(some), -1)
                row, query = np.nonzero(total >= least)
                best = rank([best, (query, some["first"].to_numpy()[row], total[row, query])])
                full = np.bincount(best[0], minlength=len(least)) == top
                least[full] = best[2][np.searchsorted(best[0], np.flatnonzero(full), "right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best], ["query", "first", "score"])

    return classes.mapInArrow(score, "query long, first long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = 50, id_col: str = "doc_id", text_col: str = "text",
           item_id_col: str = "item_id", item_text_col: str = "text", block_chars: int = 4_000_000) -> DataFrame:
    """The `top` documents of each item: `item_id`, `rank` from 1, `doc_id` and `score`.

    Rare terms weigh more, repeats of a term count less and less, and long
    documents need more of them. Only scores above 0 rank; of equal scores
    the smaller id comes first. Rows that repeat an `item_id` are one item
    with the terms of all. Null and empty texts match nothing. Documents
    should have unique ids that are not null; other columns are ignored.
    Items are sent to the executors in blocks of about `block_chars`
    characters, each matched against all documents.
    """
    spark = docs.sparkSession
    asked = items.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text"))
    size = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_chars))
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        index = Queries([tuple(r) for r in rows])
        if index.numbers:
            found = found.unionByName(_search_block(docs, index, top, id_col, text_col))
    return found


def _search_block(docs: DataFrame, index: Queries, top: int, id_col: str, text_col: str) -> DataFrame:
    spark = docs.sparkSession
    queries = spark.sparkContext.broadcast(index)
    vectors = written(count_terms(docs, queries, id_col, text_col), "search-vectors")
    texts, length = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = document_counts(vectors, len(index.numbers))
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    # Grouping compares whole vectors; the hash only says where they meet.
    matching = vectors.where(F.length("vector") > 0).withColumn(
        "m", F.expr(f"50 + (50 * n * {texts}L) div {max(1, length)}L")).drop("n")
    classes = written(matching.groupBy("m", "vector").agg(F.min("doc_id").alias("first")), "search-classes")
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "first")
    chosen = written(best_classes(classes, queries, weights, top).withColumn("nth", F.row_number().over(by_score))
                     .where(F.col("nth") <= top).drop("nth"), "search-chosen")

    # At most `top` classes for each item of the block, and as many members of each class.
    opened = classes.join(F.broadcast(chosen.select("first").distinct()), "first").withColumn(
        "hash", F.xxhash64("m", "vector"))
    near = matching.withColumn("hash", F.xxhash64("m", "vector")).join(
        F.broadcast(opened.select("hash").distinct()), "hash", "left_semi")
    by_id = Window.partitionBy("first").orderBy("doc_id")
    members = near.join(opened, ["hash", "m", "vector"]).select("first", "doc_id").withColumn(
        "nth", F.row_number().over(by_id)).where(F.col("nth") <= top)
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    names = spark.createDataFrame(list(enumerate(index.ids)), "query long, item_id long")
    return (chosen.join(members, "first").withColumn("rank", F.row_number().over(ranked))
            .where(F.col("rank") <= top).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents closest to each benchmark item."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
