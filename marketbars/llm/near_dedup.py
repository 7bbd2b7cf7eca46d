"""Near duplicates: documents whose bags of five-word shingles overlap by 0.8 or more.

Each document gets a BagMinHash signature, cut into bands. Documents with
equal bags are one from here on. The others are sorted within each band, so
that those of a bucket stand together. A few bits of each signature tell
which pairs of a bucket are likely: each document is first paired with the
bucket's most central ones and along a tree of the closest pairs. The shingle
bags themselves decide whether a pair is linked, and linked documents form a
group. Where a bucket still holds different groups, similar documents of two
groups must share one of their rarest shingles, so all pairs that do are
compared too. Large groups never meet in all their pairs, and yet no link
between two groups is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.llm.bag_minhash import mix, signatures
from marketbars.llm.components import components
from marketbars.llm.tables import read_table, written

BATCH_ELEMENTS = 100_000
SLICE = 300  # documents of a bucket that are compared by their bits at a time
HUBS = 4  # central documents of a bucket that its later slices are compared with too


def word_hashes(text: Column, shingle_words: int) -> Column:
    """Hashes of the lower-case words; texts with fewer words than a shingle are filled up with 0."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    missing = F.when(F.size(hashes) > 0, F.greatest(F.lit(0), shingle_words - F.size(hashes))).otherwise(0)
    return F.concat(hashes, F.array_repeat(F.lit(0).cast("long"), missing))


def shingle_bags(batch: pa.RecordBatch, shingle_words: int) -> Iterator[np.ndarray]:
    """The sorted shingle hashes of each row's `words`, repeats included."""
    words = batch["words"]
    offsets = words.offsets.to_numpy()
    values = words.values.to_numpy().astype(np.uint64)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        count = max(0, end - start - shingle_words + 1)
        found = np.zeros(count, np.uint64)
        for k in range(shingle_words):
            found = mix(found + values[start + k:start + k + count])
        yield np.sort(found)


def numbered(bag: np.ndarray) -> np.ndarray:
    """A sorted bag as a set: its second, third and later copies of a shingle get hashes of their own."""
    rows = np.arange(len(bag))
    first = np.maximum.accumulate(np.where(np.append(True, bag[1:] != bag[:-1])[:len(bag)], rows, 0))
    return np.where(rows > first, mix(bag + mix((rows - first).astype(np.uint64))), bag).view(np.int64)


def sketch(docs: DataFrame, shingle_words: int, bands: int, rows: int) -> DataFrame:
    """`id`, `bag` (a digest of the shingle bag), `place` (a sort key that similar bags share), `bits` and `keys` by band.

    `bits` has one bit for each of up to 128 signature components, filled up with 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def close() -> pa.RecordBatch:
            elements, weights = zip(*(np.unique(b, return_counts=True) for b in bags))
            owners = np.repeat(np.arange(len(bags)), [len(e) for e in elements])
            found = signatures(np.concatenate(elements), np.concatenate(weights), owners, len(bags), bands * rows)
            parts = found.view(np.uint64).reshape(len(bags), bands, rows)
            keys = np.zeros((len(bags), bands), np.uint64)
            for row in range(rows):
                keys = mix(keys + parts[:, :, row])
            place = (mix(parts[:, 0, 0]) >> np.uint64(33) << np.uint64(31)) | (mix(parts[:, 1, 0]) >> np.uint64(33))
            bits = np.zeros((len(bags), 128), np.uint8)
            bits[:, :bands * rows] = (mix(parts.reshape(len(bags), -1)) & np.uint64(1))[:, :128]
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([hashlib.blake2b(b.tobytes(), digest_size=16).digest() for b in bags]),
                 pa.array(place.astype(np.int64)), pa.array([b.tobytes() for b in np.packbits(bits, axis=1)]),
                 pa.array(list(keys.astype(np.int64)), pa.list_(pa.int64()))], ["id", "bag", "place", "bits", "keys"])

        for batch in batches:
            ids, bags, size = [], [], 0
            for doc_id, bag in zip(batch["id"].to_pylist(), shingle_bags(batch, shingle_words)):
                ids.append(doc_id)
                bags.append(bag)
                size += len(bag)
                if size > BATCH_ELEMENTS:
                    yield close()
                    ids, bags, size = [], [], 0
            if ids:
                yield close()

    return docs.mapInArrow(run, "id long, bag binary, place long, bits binary, keys array<long>")


def likely_pairs(bits: np.ndarray, hubs: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Pairs among rows of `bits` that hold together all that are alike, and the rows from the most central one on.

    Every row is paired with the `hubs` most central ones, and the closest
    pairs form a tree over all rows. So copies that resemble only their
    original are paired with it, and so are two families with one link.
    """
    if len(bits) == 2:
        return np.array([[1], [0]]), np.arange(2)
    ones = np.unpackbits(bits.view(np.uint8), axis=1)
    central = np.argsort(np.bitwise_count(bits ^ np.packbits(ones.mean(axis=0) > 0.5).view(np.uint64)).sum(axis=1), kind="stable")
    apart = np.bitwise_count(bits[:, None] ^ bits[None]).sum(axis=2, dtype=np.int64)
    rows = np.arange(len(bits))
    pairs = [np.stack([rows, np.full(len(rows), hub)]) for hub in central[:hubs]]
    nearest, parent = apart[0].copy(), np.zeros(len(bits), np.int64)
    nearest[0] = done = 1 << 30
    for _ in range(len(bits) - 1):
        row = int(nearest.argmin())
        pairs.append(np.array([[row], [parent[row]]]))
        closer = (apart[row] < nearest) & (nearest < done)
        nearest[closer], parent[closer] = apart[row][closer], row
        nearest[row] = done
    return np.concatenate(pairs, axis=1), central


def candidates(bags: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs `a`, `b` of ids from `bags` (`id`, `place`, `bits`, `keys`) that share a band, enough to connect each bucket.

    Also returns the `members` of the buckets in which other pairs remain:
    `band`, `key` and `id`.

    Buckets are spread over tasks by a sort, so a large one is split; the
    parts are connected through their most central ids. Each band sorts in
    another order, so documents that one band keeps apart meet in others.
    """
    def pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[np.ndarray] = []
        members: list[tuple[tuple[int, int], np.ndarray]] = []
        none = np.zeros((0, 3), np.int64)  # an id and its bits in each row

        def close(rows: np.ndarray, hubs: np.ndarray, whole: bool) -> tuple[np.ndarray, np.ndarray]:
            """Pair up rows of one bucket slice by slice; returns those left for later and the bucket's hubs."""
            if not whole or len(rows) + len(hubs) > 2 or first or last:  # else its only pair is found here
                done = len(rows) if whole else (len(rows) - 1) // SLICE * SLICE
                members.append((open_, rows[:done]))
            while len(rows) > SLICE or whole and len(rows):
                some, rows = np.concatenate([hubs, rows[:SLICE]]), rows[SLICE:]
                hubs = some[:HUBS]
                if len(some) > 1:
                    pairs, central = likely_pairs(some[:, 1:].copy().view(np.uint64))
                    found.append(some[:, 0][pairs])
                    hubs = some[central[:HUBS]]
            return rows, hubs

        def answer(ends: list[tuple]) -> pa.RecordBatch:
            a, b = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
            found.clear()
            band, key, hub = zip(*ends) if ends else ((), (), ())
            rows = np.concatenate([none, *[some for _, some in members]])
            names = np.repeat(np.array([name for name, _ in members], np.int64).reshape(-1, 2),
                              [len(some) for _, some in members], axis=0)
            members.clear()
            member = np.arange(len(a) + len(hub) + len(rows)) >= len(a) + len(hub)
            return pa.RecordBatch.from_arrays(
                [pa.concat_arrays([pa.nulls(len(a), pa.int32()), pa.array(band, pa.int32()), pa.array(names[:, 0].astype(np.int32))]),
                 pa.concat_arrays([pa.nulls(len(a), pa.int64()), pa.array(key, pa.int64()), pa.array(names[:, 1])]),
                 pa.array(np.concatenate([a, np.array(hub, np.int64), rows[:, 0]])),
                 pa.concat_arrays([pa.array(b), pa.nulls(len(hub) + len(rows), pa.int64())]), pa.array(member)],
                ["band", "key", "a", "b", "member"])

        open_, held, hubs, first, last = None, none, none, True, False
        for batch in batches:
            if not len(batch):
                continue
            names = np.stack([batch["band"].to_numpy(), batch["key"].to_numpy()], axis=1)
            bits = np.frombuffer(b"".join(batch["bits"].to_pylist()), np.int64).reshape(-1, 2)
            rows = np.concatenate([batch["id"].to_numpy()[:, None], bits], axis=1)
            edges = [0, *(np.flatnonzero((names[1:] != names[:-1]).any(axis=1)) + 1).tolist(), len(rows)]
            ends = []
            for start, end in zip(edges, edges[1:]):
                name = tuple(names[start].tolist())
                if open_ is not None and name != open_:
                    if len(held) + len(hubs) > 1 or first:  # most buckets have one document
                        _, hubs = close(held, hubs, True)
                    if first:
                        ends.append((*open_, int(hubs[0, 0])))
                    held, hubs, first = none, none, False
                open_ = name
                held = np.concatenate([held, rows[start:end]]) if len(held) else rows[start:end]
                if len(held) > SLICE:
                    held, hubs = close(held, hubs, False)
            yield answer(ends)
        if open_ is not None:
            last = True
            _, hubs = close(held, hubs, True)
            yield answer([(*open_, int(hubs[0, 0]))])

    buckets = bags.select("id", "place", "bits", F.posexplode("keys").alias("band", "key"))
    order = ["band", "key", F.xxhash64("band", "place"), F.xxhash64("band", "id")]
    found = written(buckets.repartitionByRange(*order).sortWithinPartitions(*order)
                    .select("band", "key", "id", "bits").mapInArrow(pair_up, "band int, key long, a long, b long, member boolean"),
                    "near-candidates")
    members = found.where("member").select("band", "key", F.col("a").alias("id"))
    cut = found.where("b IS NULL AND NOT member").select("a", F.min("a").over(Window.partitionBy("band", "key")).alias("b"))
    pairs = (found.where("b IS NOT NULL").select("a", "b").unionByName(cut).where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    return pairs, members


def in_several_groups(rows: DataFrame, bucket: list[str]) -> DataFrame:
    """The `rows` whose bucket holds several groups (`root`), with the `largest` group of the bucket."""
    mixed = (rows.groupBy(*bucket, "root").agg(F.count(F.lit(1)).alias("n"))
             .groupBy(*bucket).agg(F.max_by("root", F.struct("n", "root")).alias("largest"), F.count(F.lit(1)).alias("groups"))
             .where("groups > 1").drop("groups"))
    return rows.join(mixed, bucket)


def rare_shingles(docs: DataFrame, similarity: float, shingle_words: int) -> DataFrame:
    """For each document the `shingle`s that any similar one of another group must share one of.

    `docs` has `id`, its group (`root`) and `words`. Shingles are ordered from
    those that only one group has to the most frequent ones. `left` is the
    part of the bag from a shingle on, repeats included, and `size` the whole:
    if two bags first meet in a shingle, they share no more than the lesser
    `left`. So a shingle counts only while enough is left for a similar bag.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                some = batch.slice(start, 500)
                found, n = zip(*(np.unique(b, return_counts=True) for b in shingle_bags(some, shingle_words)))
                owners = np.repeat(np.arange(len(some)), [len(f) for f in found])
                sizes = np.array([c.sum() for c in n])
                yield pa.RecordBatch.from_arrays(
                    [some["id"].take(pa.array(owners)), some["root"].take(pa.array(owners)), pa.array(sizes[owners]),
                     pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(n))],
                    ["id", "root", "size", "shingle", "n"])

    counted = docs.mapInArrow(count, "id long, root long, size long, shingle long, n long")
    shared = (counted.groupBy("shingle").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.count(F.lit(1)).alias("docs"))
              .where("least < most").select("shingle", "docs"))
    from_here = Window.partitionBy("id").orderBy(F.desc("docs"), F.desc("shingle"))
    return (counted.join(shared, "shingle").withColumn("left", F.sum("n").over(from_here))
            .where(F.col("left") >= similarity * F.col("size") - 1e-6).select("id", "root", "size", "shingle", "left"))


def pairs_between_groups(shingles: DataFrame, similarity: float) -> DataFrame:
    """Pairs `a`, `b` of different groups that may be similar enough, by their `rare_shingles`.

    No similar pair is left out. Only documents outside the largest group
    that has a shingle look for partners, so that group never meets itself.
    """
    rows = in_several_groups(shingles, ["shingle"])
    left, right = rows.where("root <> largest").alias("l"), rows.alias("r")
    needed = (F.col("l.size") + F.col("r.size")) * (similarity / (1 + similarity)) - 1e-6
    met = F.expr("l.shingle = r.shingle AND l.root <> r.root AND (r.root = r.largest OR l.id > r.id)")
    return left.join(right, met & (F.least("l.left", "r.left") >= needed)).select(
        F.greatest("l.id", "r.id").alias("a"), F.least("l.id", "r.id").alias("b")).distinct()


def overlap(left: Column, right: Column) -> Column:
    """Weighted Jaccard similarity of two bags, given as arrays of their `numbered` shingles."""
    shared = F.size(F.array_intersect(left, right))
    return F.try_divide(shared, F.size(left) + F.size(right) - shared)  # null if both are empty


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8,
                shingle_words: int = 5, bands: int = 40, rows: int = 3) -> DataFrame:
    """One row per row of `docs`: `doc_id`, `group_id` (the smallest id of its group) and `kept`.

    With the default bands, the chance that a pair at the threshold shares
    none is below 1 in a million million. Every similar pair that shares one
    is found, unless other links join it already. Texts with fewer words than
    a shingle count as one shingle. Texts without words, null ones too, are
    copies of each other. Ids should be unique: rows that repeat an id share
    its group, and rows with a null id join a group but start none. Whole
    texts count; other columns are ignored.
    """
    def bag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                some = batch.slice(start, 500)
                found = [numbered(b) for b in shingle_bags(some, shingle_words)]
                yield pa.RecordBatch.from_arrays([some["id"], pa.array(found, pa.list_(pa.int64()))], ["id", "shingles"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    hashed = texts.select("id", word_hashes(F.col("text"), shingle_words).alias("words"))
    sketches = written(sketch(hashed, shingle_words, bands, rows), "near-sketches")
    bags = written(sketches.groupBy("bag").agg(F.min("id").alias("id"), F.first("place").alias("place"),
                                               F.first("bits").alias("bits"), F.first("keys").alias("keys")), "near-bags")
    first, members = candidates(bags.where("id IS NOT NULL"))

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs whose bags are similar enough."""
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        # Sorted and merged at every size: there are as many ids here as documents with a likely copy.
        compared = (texts.join(wanted.hint("merge"), "id", "left_semi")
                    .select("id", word_hashes(F.col("text"), shingle_words).alias("words"))
                    .mapInArrow(bag, "id long, shingles array<long>"))
        return (pairs.join(compared.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
                .join(compared.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
                .where(overlap("left", "right") >= similarity).select("a", "b"))

    pairs = written(first, "near-pairs")
    roots = components(linked(pairs))
    mixed = in_several_groups(members.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id")), ["band", "key"])
    unsure = texts.join(mixed.select("id", "root").distinct().hint("merge"), "id").select(
        "id", "root", word_hashes(F.col("text"), shingle_words).alias("words"))
    rare = written(rare_shingles(unsure, similarity, shingle_words), "near-shingles")
    others = written(pairs_between_groups(rare, similarity).join(pairs, ["a", "b"], "left_anti"), "near-pairs")
    if not others.isEmpty():
        roots = components(linked(others).unionByName(roots.select(F.col("id").alias("a"), F.col("root").alias("b"))))
    groups = (bags.select("bag", "id").join(roots, "id", "left")
              .select("bag", F.coalesce("root", "id").alias("group_id")))
    return sketches.select("id", "bag").join(groups, "bag").select(
        F.col("id").alias("doc_id"), "group_id", F.col("id").eqNullSafe(F.col("group_id")).alias("kept"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document, and the one document of each that stays."""
    return near_copies(read_table(spark, data_dir, "documents"))
