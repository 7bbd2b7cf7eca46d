"""The next-close model: standardized features into boosted regression trees.

The fitted model is one `PipelineModel`:

1. an `SQLTransformer` that standardizes the 14 features with the mean and
   population deviation of the training rows (a deviation of 0 counts as
   1), fitted with one aggregate over the training rows;
2. a `VectorAssembler` in model order;
3. a `GBTRegressionModel` with squared loss.

Spark fits each tree after the first to twice the residual of squared
loss, so a step size of `learning_rate / 2` matches boosting with
`learning_rate` on the residual; the first tree has weight 1.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.schemas import FEATURES

SCALED = [f"{f}_z" for f in FEATURES]
ROWS_PER_PARTITION = 100_000


@dataclass(frozen=True)
class BoostingParams:
    trees: int = 100
    depth: int = 5
    learning_rate: float = 0.1
    seed: int = 42
    max_bins: int = 32


def scaling_stats(train: DataFrame, with_count: bool = False):
    """Feature -> (mean, population deviation, 0 replaced by 1) over `train`.

    One aggregate; only its single row of 28 numbers (and, with
    `with_count`, the row count) reaches the driver.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in FEATURES:
        aggs += [F.avg(f).alias(f"{f}__mean"), F.stddev_pop(f).alias(f"{f}__std")]
    row = train.agg(*aggs).first()
    stats = {}
    for f in FEATURES:
        mean = row[f"{f}__mean"]
        std = row[f"{f}__std"]
        if mean is None:
            raise ValueError("no training rows")
        stats[f] = (float(mean), float(std) if std else 1.0)
    return (stats, int(row["__rows"])) if with_count else stats


def scaler(stats: dict[str, tuple[float, float]]) -> SQLTransformer:
    """A transformer adding `<feature>_z = (value - mean) / deviation`."""
    terms = ", ".join(
        f"(CAST(`{f}` AS DOUBLE) - ({stats[f][0]!r})) / ({stats[f][1]!r}) AS `{f}_z`"
        for f in FEATURES)
    return SQLTransformer(statement=f"SELECT *, {terms} FROM __THIS__")


def scaled_array(stats: dict[str, tuple[float, float]]):
    """The standardized features as an `array<double>` column expression."""
    return F.array(*[(F.col(f).cast("double") - F.lit(stats[f][0])) / F.lit(stats[f][1])
                     for f in FEATURES])


def training_partitions(rows: int) -> int:
    return max(1, math.ceil(rows / ROWS_PER_PARTITION))


def fit_price_model(train: DataFrame, params: BoostingParams = BoostingParams(),
                    label: str = "label") -> PipelineModel:
    """Fit scaling on `train` alone, then the boosted trees on the scaled rows.

    Boosting makes several passes per tree over the training rows, so they
    are cached, in one partition per `ROWS_PER_PARTITION` rows: enough
    tasks to spread a large set, and few enough that a small one does not
    pay per-task overhead hundreds of times.
    """
    stats, count = scaling_stats(train, with_count=True)
    booster = GBTRegressor(
        featuresCol="features", labelCol=label, predictionCol="prediction",
        maxIter=params.trees, maxDepth=params.depth, stepSize=params.learning_rate / 2,
        seed=params.seed, maxBins=params.max_bins, lossType="squared",
    )
    pipeline = Pipeline(stages=[
        scaler(stats),
        VectorAssembler(inputCols=SCALED, outputCol="features"),
        booster,
    ])
    rows = train.select(*FEATURES, label).repartition(training_partitions(count)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(rows)
    finally:
        rows.unpersist()


def predict(model: PipelineModel, rows: DataFrame, output: str = "prediction") -> DataFrame:
    """Rows with the model's prediction in `output`; helper columns dropped.

    A prediction depends only on the row's own 14 features.
    """
    keep = rows.columns
    scored = model.transform(rows)
    return scored.select(*keep, F.col("prediction").alias(output))


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
