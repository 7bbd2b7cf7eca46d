"""Long passages that occur more than once, found by sorting suffixes.

Every window of `length` bytes has an anchor: the place within it whose next
bytes hash lowest. Equal windows have equal anchors, and windows side by side
mostly share theirs, so a text needs one suffix for each anchor instead of
one for each byte. A context is all the windows of one anchor.

Contexts that occur twice as a whole are found by counting. Of the others,
only those whose anchor's bytes occur elsewhere can hold a repeated window.
Their suffixes are dealt to tasks by sampled splitters and sorted there;
neighbours with the same leading bytes are compared window by window. A
group of neighbours too large for one task is dealt out by the bytes after
the leading ones, and compared across the boundaries that cut it.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.llm.bag_minhash import mix
from marketbars.llm.tables import read_table, written

BASE = 0x100000001B3
NO_ID = -1 << 63  # stands for a null id in joins
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


@functools.lru_cache(maxsize=4)
def powers(base: int, size: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size, base, np.uint64)]))


class Contexts:
    """The contexts of a text: where their windows start and end, their anchors, and hashes of both.

    `first` and `last` are the first and last window of each context, `at`
    its anchor, `gram` the hash of the `lead` bytes there and `key` the hash
    of the whole context.
    """

    def __init__(self, text: bytes, length: int, lead: int):
        self.first = self.last = self.at = np.zeros(0, np.int64)
        self.gram = self.key = np.zeros(0, np.int64)
        if len(text) < length:
            return
        # A hash of any stretch comes from two sums, as in a polynomial with its lowest power divided out.
        size = 1 << len(text).bit_length()
        up, down = powers(BASE, size), powers(pow(BASE, -1, 1 << 64), size)
        codes = mix(np.arange(1, 257, dtype=np.uint64))[np.frombuffer(text, np.uint8)]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * down[:len(text)])])
        grams = mix((sums[lead:] - sums[:-lead]) * up[:len(sums) - lead])
        width = length - lead + 1
        # The lowest hash of each window, leftmost if equal: hash and place in one number.
        ranked = grams >> np.uint64(32) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)
        blocks = np.full((len(grams) // width + 1) * width, ~np.uint64(0))
        blocks[:len(grams)] = ranked
        blocks = blocks.reshape(-1, width)
        onward = np.minimum.accumulate(blocks, axis=1).ravel()
        back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = len(text) - length + 1
        anchor = (np.minimum(back[:windows], onward[width - 1:width - 1 + windows]) & np.uint64(2**32 - 1)).astype(np.int64)
        self.first = np.concatenate([[0], np.flatnonzero(anchor[1:] != anchor[:-1]) + 1])
        self.last = np.concatenate([self.first[1:] - 1, [windows - 1]])
        self.at = anchor[self.first]
        self.gram = grams[self.at].view(np.int64)
        whole = (sums[self.last + length] - sums[self.first]) * up[self.first]
        self.key = mix(whole + mix((self.last - self.first + 1).astype(np.uint64))).view(np.int64)


def same_windows(data: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """A number for each window of `data`, shared by equal windows of a group; -1 if there is no equal one.

    A multikey sort: windows are ordered by their next 8 bytes, and only
    those still tied go on to the 8 after.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    words = np.zeros(len(data), np.uint64)
    for k in range(8):
        words = words << np.uint64(8) | padded[k:k + len(data)]
    tied = np.argsort(groups, kind="stable")
    group = groups[tied]
    for depth in range(0, length, 8):
        word = words[starts[tied] + min(depth, length - 8)]
        if ((word[1:] != word[:-1]) & (group[1:] == group[:-1])).any():
            order = np.lexsort((word, group))
            tied, group, word = tied[order], group[order], word[order]
        fresh = np.ones(len(tied), np.int64)
        fresh[1:] = (group[1:] != group[:-1]) | (word[1:] != word[:-1])
        group = np.cumsum(fresh) - 1
        more = np.bincount(group, minlength=1)[group] > 1
        tied, group = tied[more], group[more]
    found = np.full(len(starts), -1)
    found[tied] = group
    return found


def compare_neighbours(batches: Iterator[pa.RecordBatch], length: int, chunk_windows: int) -> Iterator[pa.RecordBatch]:
    """Repeated windows among sorted contexts, as runs: `id`, `key`, `start` (in the context) and `size`.

    Neighbours are compared in chunks that keep groups whole, but for `wide`
    groups, which other tasks share. The different windows of these are
    given too, one by one with a `digest`, to be compared across chunks.
    """
    def compare(chunk: pa.Table) -> pa.RecordBatch:
        texts, sizes = chunk["context"].to_pylist(), chunk["windows"].to_numpy()
        base = np.cumsum([0, *map(len, texts)])[:-1]
        owner = np.repeat(np.arange(len(texts)), sizes)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        starts, data = base[owner] + inside, b"".join(texts)
        gram = chunk["gram"].to_numpy()
        group = np.cumsum(np.concatenate([[0], gram[1:] != gram[:-1]]))
        same = same_windows(np.frombuffer(data, np.uint8), starts, group[owner], length)
        repeated = same >= 0
        begins = repeated.copy()
        begins[1:] &= ~repeated[:-1] | (inside[1:] == 0)
        run = np.flatnonzero(begins)
        run_sizes = np.bincount(np.cumsum(begins)[repeated] - 1, minlength=len(run)).astype(np.int64)
        once = ~repeated
        once[np.unique(same, return_index=True)[1]] = True
        shown = np.flatnonzero(chunk["wide"].to_numpy()[owner] & once)
        digests = [hashlib.blake2b(data[s:s + length], digest_size=16).digest() for s in starts[shown].tolist()]
        rows = np.concatenate([run, shown])
        who = pa.array(owner[rows])
        return pa.RecordBatch.from_arrays(
            [chunk["id"].combine_chunks().take(who), chunk["key"].combine_chunks().take(who), pa.array(inside[rows]),
             pa.array(np.concatenate([run_sizes, np.ones(len(shown), np.int64)])),
             pa.array([None] * len(run) + digests, pa.binary())], ["id", "key", "start", "size", "digest"])

    held = None
    for batch in batches:
        for at in range(0, len(batch), 1000):
            some = pa.Table.from_batches([batch.slice(at, 1000)])
            held = pa.concat_tables([held, some]) if held else some
            if pc.sum(held["windows"]).as_py() >= chunk_windows:
                gram = held["gram"].to_numpy()
                whole = len(held) if held["wide"][-1].as_py() else int(np.flatnonzero(gram != gram[-1])[-1:].sum()) + 1
                if whole > 1 or len(held) == 1:
                    yield compare(held.slice(0, whole))
                    held = held.slice(whole)
    if held:
        yield compare(held)


def look_up(rows: DataFrame, figures: DataFrame, keys: list[str], salt_from: str, salts: int = 16) -> DataFrame:
    """Join `figures`, one row for each key, to `rows`; a key that many rows share is spread over `salts` groups."""
    spread = figures.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    salt = F.pmod(F.xxhash64(salt_from), F.lit(salts)).cast("int")
    return rows.withColumn("_salt", salt).join(spread.hint("merge"), [*keys, "_salt"]).drop("_salt")


def remove_repeats(docs: DataFrame, length: int = 400, lead: int = 128, id_col: str = "doc_id", text_col: str = "text",
                   chunk_windows: int = 400_000, group_contexts: int = 10_000) -> DataFrame:
    """One row per row of `docs`: what is left of its text without repeated passages.

    A byte is removed if a string of `length` bytes that covers it also
    starts anywhere else, in the same text or in another one; all copies go.
    `n_spans` counts the removed runs and `kept_sha256` is the digest of the
    bytes left. Null texts count as empty. Rows that repeat an id are
    separate texts, and so copies of each other if their texts are equal;
    null ids are kept. Other columns are ignored.

    Up to `group_contexts` different contexts with the same `lead` bytes at
    their anchors are compared in one task. Larger groups are spread.
    """
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                some, rows = batch.slice(start, 500), [np.zeros((0, 4), np.int64)]
                for doc_id, text in zip(some["id"].to_pylist(), some["text"]):
                    found = Contexts(text.as_buffer(), length, lead)
                    _, at, n = np.unique(found.key, return_index=True, return_counts=True)
                    rows.append(np.stack([np.full(len(at), doc_id), found.gram[at], found.key[at], n], axis=1))
                yield pa.RecordBatch.from_arrays(list(map(pa.array, np.concatenate(rows).T)), ["id", "gram", "key", "n"])

    marks = written(texts.mapInArrow(mark, "id long, gram long, key long, n long"), "repeat-marks")
    contexts = written(marks.groupBy("gram", "key").agg(F.sum("n").alias("n"), F.min("id").alias("owner")), "repeat-contexts")
    grams = contexts.groupBy("gram").agg(F.count("*").alias("kinds"), F.sum("n").alias("times")).where("times > 1")
    shared = look_up(contexts, grams.select("gram", "kinds"), ["gram"], "key")
    # One owner sends a context whose anchor's bytes stand in other contexts too.
    mine = look_up(marks.select("id", "gram", "key"), shared, ["gram", "key"], "id").groupBy("id").agg(
        F.collect_set(F.when(F.col("n") > 1, F.col("key"))).alias("whole"),
        F.collect_set(F.when((F.col("kinds") > 1) & (F.col("id") == F.col("owner")),
                             F.struct("key", (F.col("kinds") > group_contexts).alias("wide")))).alias("sent"))
    involved = written(texts.join(mine.hint("merge"), "id"), "repeat-texts")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, sent in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), batch["sent"].to_pylist()):
                found, wide = Contexts(text, length, lead), {c["key"]: c["wide"] for c in sent}
                _, once = np.unique(found.key, return_index=True)
                chosen = once[np.isin(found.key[once], np.array(list(wide), np.int64))]
                first, last, at = (x[chosen] for x in (found.first, found.last, found.at))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(chosen), doc_id)), pa.array(found.key[chosen]), pa.array(found.gram[chosen]),
                     pa.array([wide[k] for k in found.key[chosen].tolist()], pa.bool_()), pa.array(last - first + 1),
                     pa.array(at - first),
                     pa.array([text[a:b] for a, b in zip(first.tolist(), (last + length).tolist())], pa.binary())],
                    ["id", "key", "gram", "wide", "windows", "before", "context"])

    sent = involved.where(F.size("sent") > 0).select("id", "text", "sent").mapInArrow(
        send, "id long, key long, gram long, wide boolean, windows long, before long, context binary")
    suffix = F.expr("substring(context, int(before) + 1)")
    leading = F.when(F.col("wide"), suffix).otherwise(F.substring(suffix, 1, lead))
    compared = written(
        sent.repartitionByRange(leading).sortWithinPartitions(suffix)
        .select("id", "key", "gram", "wide", "windows", "context")
        .mapInArrow(lambda batches: compare_neighbours(batches, length, chunk_windows),
                    "id long, key long, start long, size long, digest binary"), "repeat-runs")
    # A window stands here once for each chunk that has it.
    across = compared.where("digest IS NOT NULL").withColumn(
        "chunks", F.count("*").over(Window.partitionBy("digest"))).where("chunks > 1")
    runs = compared.where("digest IS NULL").unionByName(across.drop("chunks")).groupBy("id").agg(
        F.collect_list(F.struct("key", "start", "size")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, whole, runs in zip(*(batch[c].to_pylist() for c in ("id", "text", "whole", "runs"))):
                found = Contexts(text, length, lead)
                change = np.zeros(len(text) + 1, np.int64)
                all_ = np.isin(found.key, np.array(whole, np.int64))
                np.add.at(change, found.first[all_], 1)
                np.add.at(change, found.last[all_] + length, -1)
                at = dict(zip(found.key.tolist(), found.first.tolist()))
                for run in runs or []:
                    if run["key"] in at:
                        start = at[run["key"]] + run["start"]
                        change[start] += 1
                        change[start + run["size"] - 1 + length] -= 1
                gone = np.cumsum(change)[:-1] > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                rows.append((doc_id, len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), [c.split()[0] for c in RESULT.split(", ")])

    changed = involved.drop("sent").join(runs.hint("merge"), "id", "left").mapInArrow(cut, RESULT)
    alone = texts.select("id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("kept_sha256")) \
        .join(mine.select("id"), "id", "left_anti").select(
            F.col("id").alias("doc_id"), "n_bytes", F.lit(0).cast("long").alias("n_removed"),
            F.lit(0).cast("long").alias("n_spans"), "kept_sha256")
    return changed.unionByName(alone).withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 400 bytes or more that occur more than once."""
    return remove_repeats(read_table(spark, data_dir, "documents"))
