"""Jobs that train, save, load and apply the next-close model.

The model is kept per data folder under the shared checkpoint folder
(or at an explicit `model_path`). Training reads the history features;
scoring reads history rows, prediction requests and single candles.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions.columns import expected_change_pct, round_half_up, trading_signal
from marketbars.functions.features import snapshot_feature_columns
from marketbars.operators import model as mdl
from marketbars.operators.stats import statistic_columns
from marketbars.plans import history, requests
from marketbars.schemas import FEATURES
from marketbars.session import folder_tag, path_exists, shared_dir, use_utc
from marketbars.sources import requests as rq

# What loading reports when a model's files are missing or hold something else.
UNREADABLE_MODEL = ("PATH_NOT_FOUND", "Input path does not exist", "FileNotFoundException",
                    "UNABLE_TO_INFER_SCHEMA", "ChecksumException", "is not a Parquet file",
                    "CANNOT_READ_FILE_FOOTER", "ParseException", "MappingException")

MESSAGE = "Prediction based on {} OHLCV data points"


def default_model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the model trained on `data_dir` is kept."""
    tag = folder_tag(data_dir)
    return os.path.join(shared_dir(spark), "price_model", tag)


def _train(spark: SparkSession, data_dir: str, params: mdl.BoostingParams,
           model_path: str) -> tuple[PipelineModel, DataFrame]:
    """Fit and save the model; returns it and the labelled rows.

    The labelled feature rows feed the scaling statistics, the fit and the
    metrics, so they are checkpointed once to the shared checkpoint folder:
    computed a single time and safe from lost executors.
    """
    shared_dir(spark)
    labelled = history.labelled_rows(spark, data_dir).checkpoint(eager=True)
    model = mdl.fit_price_model(labelled.where(F.col("split") == "train"), params)
    mdl.save_model(model, model_path)
    return model, labelled


def train_price_model(spark: SparkSession, data_dir: str, model_path: str | None = None,
                      params: mdl.BoostingParams = mdl.BoostingParams()) -> DataFrame:
    """Train the model on each symbol's earlier 80% of labelled history rows,
    save it, and report rows, R^2 and MAE for the train and test splits."""
    path = model_path or default_model_path(spark, data_dir)
    model, labelled = _train(spark, data_dir, params, path)
    scored = mdl.predict(model, labelled)
    return history.fit_metrics(scored, ["split"])


def load_or_train(spark: SparkSession, data_dir: str, model_path: str | None = None,
                  params: mdl.BoostingParams = mdl.BoostingParams()) -> PipelineModel:
    """The saved model when it loads, else a newly trained and saved one.

    Only a model that is missing, in part or whole, or whose files are not a
    model's is trained anew. Any other error, such as a storage that does
    not answer, fails the job and leaves the saved model as it is.
    """
    path = model_path or default_model_path(spark, data_dir)
    if path_exists(spark, f"{path}/metadata"):
        try:
            return mdl.load_model(path)
        except Exception as err:
            unreadable = isinstance(err, ValueError) or any(sign in str(err) for sign in UNREADABLE_MODEL)
            if not unreadable:
                raise
    model, _ = _train(spark, data_dir, params, path)
    return model


def load_or_train_model(spark: SparkSession, data_dir: str,
                        model_path: str | None = None) -> DataFrame:
    """Reuse or train the model, and report what it is and how well it fits
    the history now: its path, number of trees and feature order, with rows,
    R^2 and MAE for the train and test splits."""
    path = model_path or default_model_path(spark, data_dir)
    model = load_or_train(spark, data_dir, path)
    trees = model.stages[-1].getNumTrees
    fit = history.fit_metrics(mdl.predict(model, history.labelled_rows(spark, data_dir)), ["split"])
    return fit.select(F.lit(path).alias("model_path"), F.lit(int(trees)).alias("trees"),
                      F.array(*map(F.lit, FEATURES)).alias("features"), *fit.columns)


def saved_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> PipelineModel:
    """The saved model; fails the job when there is none."""
    path = model_path or default_model_path(spark, data_dir)
    try:
        return mdl.load_model(path)
    except Exception as err:
        raise RuntimeError(f"no saved price model at {path}; train one first") from err


def _model(spark: SparkSession, data_dir: str, model_path: str | None) -> PipelineModel:
    """Scoring jobs use the saved model, training one first if the folder has none."""
    return load_or_train(spark, data_dir, model_path)


def per_symbol_model_metrics(spark: SparkSession, data_dir: str,
                             model_path: str | None = None) -> DataFrame:
    """The model's rows, R^2 and MAE per symbol and split."""
    model = _model(spark, data_dir, model_path)
    scored = mdl.predict(model, history.labelled_rows(spark, data_dir))
    return history.fit_metrics(scored, ["symbol", "split"])


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14 features of every labelled row, standardized with statistics
    of the training rows only."""
    labelled = history.labelled_rows(spark, data_dir)
    stats = mdl.scaling_stats(labelled.where(F.col("split") == "train"))
    return labelled.select("file_name", "line_no", "split",
                           mdl.scaled_array(stats).alias("scaled"))


def predict_next_close(spark: SparkSession, data_dir: str,
                       model_path: str | None = None) -> DataFrame:
    """Every history row scored with the saved model on its history features."""
    return _scored_history(spark, data_dir, model_path).select(*history.KEY, "prediction")


def _scored_history(spark: SparkSession, data_dir: str, model_path: str | None) -> DataFrame:
    model = _model(spark, data_dir, model_path)
    return mdl.predict(model, history.history_features(spark, data_dir, label=False))


def score_snapshots(model: PipelineModel, candles: DataFrame, keep: list[str]) -> DataFrame:
    """Candles with `predicted_price` from their snapshot features, the
    expected change and the signal (unrounded); `keep` columns pass through."""
    feats = snapshot_feature_columns()
    rows = candles.select(*keep, "close", *[feats[f].alias(f) for f in FEATURES])
    scored = mdl.predict(model, rows, "predicted_price")
    change = expected_change_pct("close", "predicted_price")
    return scored.withColumn("expected_change_pct", change).withColumn(
        "trading_signal", trading_signal(change))


def score_prediction_requests(spark: SparkSession, data_dir: str,
                              model_path: str | None = None) -> DataFrame:
    """Answer each prediction request: statistics of its candles, the model's
    forecast from its last candle, the expected change and the signal.

    An invalid request gets status `error` and its error as message.
    """
    use_utc(spark)
    model = saved_model(spark, data_dir, model_path)
    checked = requests.checked_prediction_elements(spark, data_dir)
    last = F.struct(*[F.col(c) for c in ["idx", "ts", "symbol", "open", "high", "low",
                                          "close", "volume"]])
    per_request = checked.groupBy("request_id").agg(
        F.first("valid").alias("valid"),
        F.first("request_error").alias("request_error"),
        F.max_by(last, "idx").alias("last"),
        F.struct(*statistic_columns()).alias("batch_stats"),
    )
    valid = per_request.where("valid").select(
        "request_id", "batch_stats", *[F.col(f"last.{c}").alias(c) for c in
                                       ["open", "high", "low", "close", "volume"]])
    scored = score_snapshots(model, valid, ["request_id", "batch_stats"])
    answered = scored.select(
        "request_id", F.lit("success").alias("status"),
        round_half_up("predicted_price").alias("predicted_price"),
        round_half_up("close").alias("current_price"),
        round_half_up("expected_change_pct").alias("expected_change_pct"),
        "trading_signal", "batch_stats",
        F.format_string(MESSAGE.replace("{}", "%d"), F.col("batch_stats.num_messages"))
        .alias("message"))
    refused = per_request.where(~F.col("valid")).select(
        "request_id", F.lit("error").alias("status"),
        F.lit(None).cast("double").alias("predicted_price"),
        F.lit(None).cast("double").alias("current_price"),
        F.lit(None).cast("double").alias("expected_change_pct"),
        F.lit(None).cast("string").alias("trading_signal"),
        F.lit(None).cast(answered.schema["batch_stats"].dataType).alias("batch_stats"),
        F.col("request_error").alias("message"))
    return answered.unionByName(refused)


def score_single_candles(spark: SparkSession, data_dir: str,
                         model_path: str | None = None) -> DataFrame:
    """Score each single posted candle as a request of length one."""
    model = _model(spark, data_dir, model_path)
    typed = requests.typed_single_candles(spark, data_dir, rq.PREDICT_SINGLE)
    ok = typed.where(F.col("error").isNull()).select(
        "request_id", "open", "high", "low", "close", "volume")
    scored = score_snapshots(model, ok, ["request_id"]).select(
        "request_id", F.lit("success").alias("status"),
        round_half_up("close").alias("current_price"),
        round_half_up("predicted_price").alias("predicted_price"),
        round_half_up("expected_change_pct").alias("expected_change_pct"),
        "trading_signal")
    refused = typed.where(F.col("error").isNotNull()).select(
        "request_id", F.lit("error").alias("status"),
        *[F.lit(None).cast("double").alias(c) for c in
          ["current_price", "predicted_price", "expected_change_pct"]],
        F.lit(None).cast("string").alias("trading_signal"))
    return scored.unionByName(refused)


def model_trading_signals(spark: SparkSession, data_dir: str,
                          model_path: str | None = None) -> DataFrame:
    """Every history row with the saved model's forecast of the next close,
    the expected change and the five-level signal."""
    change = expected_change_pct("close", "prediction")
    return _scored_history(spark, data_dir, model_path).select(
        *history.KEY,
        F.col("close").alias("current_price"), F.col("prediction").alias("predicted_price"),
        change.alias("expected_change_pct"), trading_signal(change).alias("trading_signal"))


def model_signal_counts(spark: SparkSession, data_dir: str,
                        model_path: str | None = None) -> DataFrame:
    """History rows per symbol and signal when the saved model is the
    forecast (NULL signals are a group), beside the moving-average counts."""
    return model_trading_signals(spark, data_dir, model_path).groupBy(
        "symbol", "trading_signal").agg(F.count(F.lit(1)).alias("rows"))
