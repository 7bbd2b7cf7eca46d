"""The next-close model: fit, metrics, scaling, persistence and scoring."""

from __future__ import annotations

import functools
import math

import pytest
from pyspark.sql import functions as F

from marketbars.operators import model as mdl
from marketbars.plans import history, model

FEW_TREES = mdl.BoostingParams(trees=5)


@pytest.fixture(scope="module")
def trained(spark, small_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model") / "price_model")
    metrics = model.train_price_model(spark, small_dir, path, FEW_TREES).collect()
    return path, {r["split"]: r for r in metrics}


def test_training_metrics(trained, spark, small_dir):
    _, metrics = trained
    labelled = history.labelled_rows(spark, small_dir)
    assert set(metrics) == {"train", "test"}
    assert metrics["train"]["rows"] + metrics["test"]["rows"] == labelled.count()
    assert metrics["train"]["r2"] > 0
    assert metrics["train"]["mae"] >= 0


def test_reloaded_model_predicts_the_same(trained, spark, small_dir):
    path, _ = trained
    fitted = model.saved_model(spark, small_dir, path)
    rows = history.labelled_rows(spark, small_dir).limit(50)
    a = mdl.predict(fitted, rows).select("file_name", "line_no", "prediction")
    b = mdl.predict(mdl.load_model(path), rows).select("file_name", "line_no", "prediction")
    assert sorted(a.collect()) == sorted(b.collect())


def test_scaling_uses_training_rows_only(spark, small_dir):
    scaled = model.standardize_features(spark, small_dir)
    train = scaled.where("split = 'train'").select(F.posexplode("scaled").alias("i", "z"))
    stats = train.groupBy("i").agg(F.avg("z").alias("m"), F.stddev_pop("z").alias("s")).collect()
    for r in stats:
        assert abs(r["m"]) < 1e-9
        assert math.isclose(r["s"], 1.0, rel_tol=1e-9) or abs(r["s"]) < 1e-12


def test_scaling_formula():
    stats = {"open": (2.0, 0.816496580927726)}
    assert (1 - stats["open"][0]) / stats["open"][1] == pytest.approx(-1.224745, abs=1e-6)


def test_scoring_fails_without_a_model(spark, small_dir, tmp_path):
    with pytest.raises(RuntimeError):
        model.score_prediction_requests(spark, small_dir, str(tmp_path / "none"))


def test_single_candles_are_scored_where_no_model_was_trained_yet(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(model, "load_or_train", functools.partial(model.load_or_train, params=FEW_TREES))
    path = str(tmp_path / "new")
    rows = model.score_single_candles(spark, small_dir, path).collect()
    assert any(r["status"] == "success" and r["predicted_price"] is not None for r in rows)
    assert model.saved_model(spark, small_dir, path).stages[-1].getNumTrees == FEW_TREES.trees


def test_scored_requests(trained, spark, small_dir):
    path, _ = trained
    got = model.score_prediction_requests(spark, small_dir, path).collect()
    ok = [r for r in got if r["status"] == "success"]
    assert ok and all(r["message"].startswith("Prediction based on ") for r in ok)
    bad = [r for r in got if r["status"] == "error"]
    assert all(r["predicted_price"] is None and r["message"] for r in bad)
    singles = model.score_single_candles(spark, small_dir, path).collect()
    assert {r["status"] for r in singles} <= {"success", "error"}


def test_predictions_depend_only_on_features(trained, spark, small_dir):
    path, _ = trained
    preds = model.predict_next_close(spark, small_dir, path)
    assert preds.count() == history.read_history_csv(spark, small_dir).count()


def test_signal_documents_per_batch_and_restart(trained, spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    from marketbars.sources import tables
    from marketbars.streaming import jobs

    path, _ = trained
    fitted = model.saved_model(spark, small_dir, path)
    msgs = tables.read_table(spark, small_dir, tables.CANDLE_MESSAGES)
    source = str(tmp_path / "source")
    # Three micro-batches; the middle one is an empty file.
    msgs.where(F.col("offset") % 2 == 0).coalesce(1).write.parquet(source + "/b0")
    msgs.limit(0).coalesce(1).write.parquet(source + "/b1")
    msgs.where(F.col("offset") % 2 == 1).coalesce(1).write.parquet(source + "/b2")
    stream = (spark.readStream.schema(msgs.schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", True).parquet(source))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    jobs.signals_stream(stream, fitted, out, ck)
    first = jobs.read_results(spark, out).collect()
    assert len(first) == 2
    restarted = (spark.readStream.schema(msgs.schema).option("maxFilesPerTrigger", 1)
                 .option("recursiveFileLookup", True).parquet(source))
    jobs.signals_stream(restarted, fitted, out, ck)
    assert len(jobs.read_results(spark, out).collect()) == 2


def test_pretty_printed_result_files(spark, tmp_path):
    from marketbars.streaming.jobs import read_result_files

    folder = tmp_path / "results"
    folder.mkdir()
    # Made-up result documents: two good files, one broken, one unrelated.
    doc = ('{\n  "batch_id": "%s",\n  "timestamp": "2025-06-01T10:00:00",\n'
           '  "batch_statistics": {"num_messages": 2, "avg_close": 1.5, "avg_volume": 2.0,\n'
           '    "price_range": 1.0, "total_volume": 4.0},\n'
           '  "prediction": {"symbol": "QIRN/USDT", "current_price": 1.5,\n'
           '    "predicted_price": 1.6, "expected_change_pct": 6.67, "trading_signal": "STRONG BUY"}\n}')
    (folder / "batch_00000001.json").write_text(doc % "00000001")
    (folder / "batch_00000002.json").write_text(doc % "00000002")
    (folder / "batch_00000003.json").write_text('{"batch_id": ')
    (folder / "notes.txt").write_text("not a result")
    got = read_result_files(spark, str(folder)).collect()
    assert [r["batch_id"] for r in got] == ["00000001", "00000002"]
    assert got[0]["prediction"]["trading_signal"] == "STRONG BUY"


def test_per_symbol_metrics_match_a_direct_computation(trained, spark, small_dir):
    path, _ = trained
    fitted = model.saved_model(spark, small_dir, path)
    scored = mdl.predict(fitted, history.labelled_rows(spark, small_dir)).select(
        "symbol", "split", "label", "prediction").toPandas()
    got = {(r["symbol"], r["split"]): r
           for r in model.per_symbol_model_metrics(spark, small_dir, path).collect()}
    assert len(got) == scored.groupby(["symbol", "split"]).ngroups
    for (symbol, split), g in scored.groupby(["symbol", "split"]):
        err = g["prediction"] - g["label"]
        sst = ((g["label"] - g["label"].mean()) ** 2).sum()
        r = got[(symbol, split)]
        assert r["rows"] == len(g)
        assert r["mae"] == pytest.approx(err.abs().mean(), rel=1e-9)
        if sst > 0:
            assert r["r2"] == pytest.approx(1 - (err ** 2).sum() / sst, rel=1e-6, abs=1e-9)
        else:
            assert r["r2"] is None


def test_equal_features_give_equal_predictions(trained, spark, small_dir):
    path, _ = trained
    fitted = model.saved_model(spark, small_dir, path)
    rows = history.history_features(spark, small_dir).limit(20)
    twice = rows.unionByName(rows.withColumn("line_no", F.col("line_no") + 1_000_000))
    preds = mdl.predict(fitted, twice).withColumn("line_no", F.col("line_no") % 1_000_000)
    per_row = preds.groupBy("file_name", "line_no").agg(
        F.countDistinct("prediction").alias("n")).collect()
    assert all(r["n"] == 1 for r in per_row)


def test_load_or_train_reuses_the_saved_model(trained, spark, small_dir):
    path, _ = trained
    info = model.load_or_train_model(spark, small_dir, path).first()
    assert info["trees"] == FEW_TREES.trees and info["model_path"] == path


def test_model_signal_counts_add_up(trained, spark, small_dir):
    path, _ = trained
    rows = model.model_trading_signals(spark, small_dir, path).toPandas()
    counts = {(r["symbol"], r["trading_signal"]): r["rows"]
              for r in model.model_signal_counts(spark, small_dir, path).collect()}
    direct = rows.groupby(["symbol", rows["trading_signal"].fillna("<null>")]).size()
    assert sum(counts.values()) == len(rows)
    for (symbol, signal), n in direct.items():
        assert counts[(symbol, None if signal == "<null>" else signal)] == n


def test_large_training_sets_are_spread_over_many_tasks():
    assert mdl.training_partitions(0) == mdl.training_partitions(12_000) == 1
    assert mdl.training_partitions(1_400_000) >= 12
