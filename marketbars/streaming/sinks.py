"""Stream sources and idempotent micro-batch sinks.

Every sink writes a micro-batch into its own `batch_id=<n>` partition with
dynamic partition overwrite, so a batch replayed after a failure replaces
its earlier output instead of adding to it. Tables that are updated in
place (bars, window statistics, latest signals) are kept as a log of
changed rows with a whole copy now and then; reading resolves each key to
its row from the latest batch.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.session import names_matching
from marketbars.sources import tables


def _exact_glob(path: str) -> str:
    """A glob that matches exactly `path` (a file stream needs a folder or a glob)."""
    folder, name = os.path.split(path)
    escaped = re.sub(r"([\[\]{}*?\\])", r"\\\1", name)
    return os.path.join(folder, escaped[:-1] + "[" + escaped[-1] + "]")


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table read as a stream of its files (new files are new input)."""
    path = tables.table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    source = path if os.path.isdir(path) else _exact_glob(path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def write_batch(df: DataFrame, folder: str, batch_id: int, fmt: str = "parquet",
                parts: Sequence[str] = ()) -> None:
    """Write one micro-batch into `folder/batch_id=<n>`, replacing a replay.
    `parts` are columns to partition the batch by as well."""
    (df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id", *parts).format(fmt).save(folder))


def read_batches(spark: SparkSession, folder: str, schema: str | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """Everything written by `write_batch`, with its `batch_id`."""
    try:
        reader = spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema + ", batch_id bigint")
        return reader.load(folder)
    except Exception as err:
        if schema is not None and ("PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER" in str(err)):
            return spark.createDataFrame([], schema + ", batch_id bigint")
        raise


def latest_per_key(log: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Resolve an update log to the row of each key from its latest batch."""
    row = F.struct(*[F.col(c) for c in columns if c not in key])
    resolved = log.groupBy(*key).agg(F.max_by(row, "batch_id").alias("_r"))
    return resolved.select(*key, *[F.col(f"_r.{c}").alias(c) for c in columns if c not in key])


def write_changes(df: DataFrame, folder: str, batch_id: int, key: Sequence[str],
                  whole_every: int = 100, parts: Sequence[str] = ()) -> None:
    """Log the rows that a micro-batch changed in a table.

    After every `whole_every` batches the whole table is written too, so
    readers need only that copy and the changes since. Older batches are
    kept; they can be removed once a later copy exists.
    """
    write_batch(df, folder, batch_id, parts=parts)
    if (batch_id + 1) % whole_every == 0:
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
        # A replay must not read the copy that it replaces.
        whole = current_rows(df.sparkSession, folder, schema, key, before=batch_id)
        write_batch(whole, f"{folder}-whole", batch_id, parts=parts)


def current_rows(spark: SparkSession, folder: str, schema: str, key: Sequence[str],
                 before: int | None = None, only: Column | None = None,
                 with_batch: bool = False) -> DataFrame:
    """The table whose changes `write_changes` logs in `folder`, from its
    last whole copy (made earlier than batch `before`) and later changes.

    `only` limits the rows by their key or partition, before any is read.
    `with_batch` adds `batch_id`, the batch that last changed or copied a row.
    """
    copies = [int(name.split("=")[1]) for name in names_matching(spark, f"{folder}-whole/batch_id=*")]
    last = max((c for c in copies if before is None or c < before), default=-1)
    log = read_batches(spark, folder, schema).where(F.col("batch_id") > last)
    if last >= 0:
        log = log.unionByName(
            read_batches(spark, f"{folder}-whole", schema).where(F.col("batch_id") == last))
    if only is not None:
        log = log.where(only)
    return latest_per_key(log, key, [c for c in log.columns if with_batch or c != "batch_id"])


def run_available(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append", once: bool = True, trigger_seconds: int = 10):
    """Run `handle` on each micro-batch of `stream` with a checkpoint.

    `once=True` processes everything available and stops (backfills,
    tests); otherwise it keeps running with a processing-time trigger and
    the started query is returned.
    """
    writer = (stream.writeStream.foreachBatch(handle).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()
