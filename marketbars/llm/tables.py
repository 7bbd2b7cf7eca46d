"""Reading the text tables, and tables written between two steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.session import run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """`df`, computed once and read back from a new folder that all executors share.

    Later steps start from the written rows, so a lost executor costs no
    recomputation of what came before.
    """
    path = run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
