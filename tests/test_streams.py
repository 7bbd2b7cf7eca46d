"""Streams: results equal the batch jobs, restarts neither lose nor repeat
rows, and replayed micro-batches replace their output."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same, rows_of_spark
from marketbars.operators import series
from marketbars.plans import streams
from marketbars.sources import tables
from marketbars.sources import topic as topic_src
from marketbars.streaming import jobs, sinks


def _split_topic(spark, data_dir, folder, parts=3):
    """The topic table as `parts` files, split by offset, in a source folder."""
    msgs = tables.read_table(spark, data_dir, tables.CANDLE_MESSAGES)
    cut = msgs.withColumn("_part", F.pmod(F.col("offset"), F.lit(parts)))
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"part{p}")
        cut.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return msgs.schema, paths


def _stream(spark, schema, source):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)


@pytest.fixture
def topic_parts(spark, odd_dir, scratch):
    schema, parts = _split_topic(spark, odd_dir, os.path.join(scratch, "parts"))
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    return schema, parts, source


def _files_of(spark, part, source, i):
    # A stream source sees files, so copy the part's file in as a new one.
    import glob
    import shutil
    for f in glob.glob(os.path.join(part, "*.parquet")):
        shutil.copy(f, os.path.join(source, f"batch{i}.parquet"))


def test_decoded_and_quarantined_cover_every_record(spark, odd_dir, topic_parts, scratch):
    schema, parts, source = topic_parts
    for i, part in enumerate(parts):
        _files_of(spark, part, source, i)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    jobs.decode_stream(_stream(spark, schema, source), out, ck)
    good = sinks.read_batches(spark, os.path.join(out, jobs.CANDLES), streams.DECODED_SCHEMA)
    bad = spark.read.parquet(os.path.join(out, jobs.QUARANTINE))
    total = tables.read_table(spark, odd_dir, tables.CANDLE_MESSAGES).count()
    assert good.count() + bad.count() == total
    assert bad.where("error is null or value is null and error is null").count() == 0
    want = topic_src.decode_messages(tables.read_table(spark, odd_dir, tables.CANDLE_MESSAGES))
    assert_same(rows_of_spark(good.drop("batch_id")), rows_of_spark(want))


def test_replayed_batch_replaces_its_output(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    folder = os.path.join(scratch, "log")
    sinks.write_batch(df, folder, 7)
    sinks.write_batch(df, folder, 7)
    sinks.write_batch(df.limit(1), folder, 8)
    assert spark.read.parquet(folder).count() == 3


def test_stream_indicators_equal_batch_series(spark, odd_dir, scratch):
    msgs = tables.read_table(spark, odd_dir, tables.CANDLE_MESSAGES)
    arrived = F.coalesce(F.unix_micros("timestamp"), F.lit(0))
    cuts = msgs.select(arrived.alias("at")).approxQuantile("at", [1 / 3, 2 / 3], 0.0)
    part = sum((arrived > cut).cast("int") for cut in cuts)
    source, out, ck = (os.path.join(scratch, name) for name in ("source", "out", "ck"))
    os.makedirs(source)
    # Each part arrives after the one before it was handled, and restarts the stream.
    for i in range(3):
        folder = os.path.join(scratch, f"arrived{i}")
        msgs.where(part == i).coalesce(1).write.parquet(folder)
        _files_of(spark, folder, source, i)
        jobs.technical_features_stream(_stream(spark, msgs.schema, source), out, ck)
    stored = sinks.read_batches(spark, os.path.join(out, jobs.FEATURES), streams.FEATURES_SCHEMA)
    assert stored.select("batch_id").distinct().count() == 3
    got = stored.drop("batch_id")
    # The same series in arrival order, as one batch window job.
    want = series.series_window(topic_src.valid_candles(msgs), ["symbol"],
                                ["broker_ts", "partition", "offset"], "broker_ts",
                                series.indicator_columns, lookahead=0,
                                chunk_seconds=None).select(*got.columns)
    assert_same(rows_of_spark(got), rows_of_spark(want))
    single = streams.stream_technical_features(spark, odd_dir, run=os.path.join(scratch, "run"))
    assert_same(rows_of_spark(single.select(*got.columns)), rows_of_spark(want))


def test_stream_ingest_equals_batch(spark, odd_dir, scratch):
    run = os.path.join(scratch, "run")
    got = streams.stream_ingest(spark, odd_dir, run=run)
    want = streams.ingested_candles_batch(spark, odd_dir)
    assert_same(rows_of_spark(got), rows_of_spark(want))
    again = streams.stream_ingest(spark, odd_dir, run=run)
    assert again.count() == got.count()


def test_topic_quarantine_and_file_stream(spark, odd_dir, topic_parts, scratch):
    msgs = tables.read_table(spark, odd_dir, tables.CANDLE_MESSAGES)
    good = topic_src.decode_messages(msgs)
    bad = topic_src.undecodable_messages(msgs)
    assert good.count() + bad.count() == msgs.count()
    assert bad.where("error is null").count() == 0
    schema, parts, source = topic_parts
    for i, part in enumerate(parts):
        _files_of(spark, part, source, i)
    stream = topic_src.read_topic_stream(spark, source, schema=schema, max_files_per_trigger=1)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    jobs.decode_stream(stream, out, ck)
    got = sinks.read_batches(spark, os.path.join(out, jobs.CANDLES), streams.DECODED_SCHEMA)
    assert got.select("batch_id").distinct().count() == 3
    assert got.count() == good.count()


def test_processing_time_trigger_runs_until_stopped(spark, odd_dir, topic_parts, scratch):
    schema, parts, source = topic_parts
    _files_of(spark, parts[0], source, 0)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    query = jobs.decode_stream(_stream(spark, schema, source), out, ck, once=False)
    try:
        query.processAllAvailable()
        _files_of(spark, parts[1], source, 1)
        query.processAllAvailable()
    finally:
        query.stop()
    got = sinks.read_batches(spark, os.path.join(out, jobs.CANDLES), streams.DECODED_SCHEMA)
    first_two = tables.read_table(spark, odd_dir, tables.CANDLE_MESSAGES).where(
        F.pmod(F.col("offset"), F.lit(3)) < 2)
    assert got.count() == topic_src.decode_messages(first_two).count()
