"""Exact duplicates: which documents carry the same text, and which one stays.

Copies are combined in three steps, so that a text with millions of copies
never meets in one task: each task merges its own copies, the rest merge
within salted groups, and the salted winners merge last. The full text is
part of every grouping key; the digest alone never decides.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.tables import read_table, written

WHITE_SPACE = r"[\x20\x09-\x0D]+"

# The result of `document_copies`, for DuckDB.
DOCUMENT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body
    FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(body) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY body)
"""


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 salts: int = 32, digest: Callable[[Column], Column] = sha256_hex) -> DataFrame:
    """One row per row of `docs`: `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256`.

    Texts are equal when they are identical after each run of white space
    becomes one space; a null text counts as empty. The smallest id of a
    group stays. Rows that repeat an id and its text count in `group_size`
    and share one verdict. Null ids never win over others; a group with no
    other id has a null `keep_id` and keeps its rows. Other columns of
    `docs` are ignored, whatever their names.
    """
    body = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, " ")
    texts = docs.select(F.col(id_col).alias("doc_id"), body.alias("body")).withColumn(
        "text_sha256", digest(F.col("body")))
    salted = (texts.withColumn("salt", F.spark_partition_id() % salts)
              .groupBy("text_sha256", "salt", "body")
              .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    # Dealt by digest alone, so that the count of texts per digest needs no other shuffle.
    groups = (salted.repartition("text_sha256").groupBy("text_sha256", "body")
              .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    digests = written(
        groups.groupBy("text_sha256").agg(
            F.count("*").alias("texts"), F.min("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size")), "exact-copies")
    if digests.where("texts > 1").isEmpty():
        found = texts.drop("body").join(digests.drop("texts"), "text_sha256")
    else:  # different texts share a digest: the texts themselves tell them apart
        found = texts.join(groups, ["text_sha256", "body"])
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return exact_copies(read_table(spark, data_dir, "documents"))
