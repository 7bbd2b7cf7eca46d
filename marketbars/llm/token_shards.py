"""Token shards: a corpus as compressed files of token ids that can be searched.

Documents lie in ascending id order, each followed by an end id. One file
holds one shard: the wavelet matrix of its ids, its documents' ids and
where each of them ends. The files are Parquet with a single row, so Spark
commits them safely to any store and any Parquet reader opens them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.llm.encoding import ID_BYTES, encoder
from marketbars.llm.tables import read_table
from marketbars.llm.wavelet import WaveletMatrix
from marketbars.session import run_dir

SHARD = ("part int, shard int, n_tokens long, doc_ids array<long>, ends array<long>, "
         "zeros array<long>, planes array<binary>, ranks array<binary>")


def write_shards(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text", shard_tokens: int = 1 << 22) -> None:
    """Encode `docs` and write them to the folder `path` as token shards.

    Shards close after the document that brings them to `shard_tokens`. A
    null text counts as empty and leaves only its end id. Null ids come
    first; rows that repeat an id are all kept, in the order of their
    texts' hashes. An empty table writes no shard. Other columns are
    ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = encoder(tokenizer_path), np.array([end_id], ID_BYTES).tobytes()
        part, shard, ids, found, size = TaskContext.get().partitionId(), 0, [], [], 0

        def close() -> pa.RecordBatch:
            matrix = WaveletMatrix.of(np.frombuffer(b"".join(found), ID_BYTES))
            ends = np.cumsum([len(x) // 4 for x in found])
            row = {"part": part, "shard": shard, "n_tokens": matrix.length, "doc_ids": ids,
                   "ends": ends.tolist(), "zeros": matrix.zeros,
                   "planes": [p.tobytes() for p in matrix.planes],
                   "ranks": [r.tobytes() for r in matrix.ranks]}
            return pa.RecordBatch.from_pylist([row], schema=layout)

        for batch in batches:
            for start in range(0, len(batch), 200):
                some = batch.slice(start, 200)
                for doc_id, found_ids in zip(some["id"].to_pylist(), words.encode(some["text"].to_pylist())):
                    ids.append(doc_id)
                    found.append(found_ids + end)
                    size += len(found[-1]) // 4
                    if size >= shard_tokens:
                        yield close()
                        shard, ids, found, size = shard + 1, [], [], 0
        if ids:
            yield close()

    layout = pa.schema([
        ("part", pa.int32()), ("shard", pa.int32()), ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
        ("zeros", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary()))])
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    order = ["id", F.xxhash64("text")]
    (texts.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encode, SHARD)
     .write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path))


def shard_starts(shards: DataFrame) -> DataFrame:
    """For each shard (`part`, `shard`), the number of tokens in all shards before it."""
    sizes = shards.select("part", "shard", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("size"))  # one row per writing task
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_start"))
    return (sizes.withColumn("inside", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
            .join(parts, "part").select("part", "shard", (F.col("part_start") + F.col("inside")).alias("shard_start")))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read shards back: one row per document with `doc_id`, `start`, `n_tokens` and `ids_crc32`.

    `start` counts the tokens of all documents before it; `ids_crc32` is
    the checksum of its ids as little-endian unsigned 32-bit integers.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch[name][i] for name in batch.schema.names}
                matrix = WaveletMatrix(row["n_tokens"].as_py(), row["zeros"].as_py(),
                                       row["planes"].as_py(), row["ranks"].as_py())
                ids = matrix.ids().astype(ID_BYTES).data.cast("B")
                ends = np.array(row["ends"].values)
                starts = np.concatenate([[0], ends[:-1]])
                crcs = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                same = np.ones(len(ends), np.int32)
                yield pa.RecordBatch.from_arrays(
                    [same * row["part"].as_py(), same * row["shard"].as_py(), row["doc_ids"].values,
                     starts, ends - starts, pa.array(crcs, pa.int64())],
                    ["part", "shard", "doc_id", "inside", "n_tokens", "ids_crc32"])

    shards = spark.read.schema(SHARD).parquet(path)
    found = shards.mapInArrow(decode, "part int, shard int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    return found.join(shard_starts(shards), ["part", "shard"]).select(
        "doc_id", (F.col("shard_start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Where `token` stands in written shards: `doc_id`, and `place` within the document, from 0.

    Each shard is asked through ranks and selects; its other ids are not decoded.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                places = WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"], row["ranks"]).places(token)
                ends = np.array(row["ends"])
                owner = np.searchsorted(ends, places, side="right")
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()).take(pa.array(owner)), pa.array(places - starts[owner])],
                    ["doc_id", "place"])

    return spark.read.schema(SHARD).parquet(path).mapInArrow(search, "doc_id long, place long")


def count_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """How often `token` occurs in each written shard, by ranks alone: `part`, `shard`, `n`."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"], row["ranks"]).count(token)
                     for row in batch.select(["n_tokens", "zeros", "planes", "ranks"]).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["part"], batch["shard"], pa.array(found, pa.int64())],
                                             ["part", "shard", "n"])

    return spark.read.schema(SHARD).parquet(path).mapInArrow(count, "part int, shard int, n long")


def document_shards(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token shards and report each document as the files give it back."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = run_dir(spark, "token-shards")
    write_shards(read_table(spark, data_dir, "documents"), path, tokenizer)
    return read_documents(spark, path)
