"""Session settings the jobs rely on."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Candle times are UTC instants; rendering and bucketing (`date_trunc`,
    `window`, `date_format`) follow the session zone, so every job pins it.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints, stream state and written tables.

    It is the cluster's `spark.checkpoint.dir`. A local session without one
    gets a fresh folder, registered with the Spark context, so that every
    later call in the session returns the same folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketbars-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/{job}/{run_id or uuid.uuid4().hex}"


def names_matching(spark: SparkSession, pattern: str) -> list[str]:
    """The names of files and folders that match a path or glob, in whatever store it names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().getName() for status in found or []]


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether anything matches the path or glob `pattern`."""
    return bool(names_matching(spark, pattern))


def folder_tag(folder: str) -> str:
    """A short name for a data folder, the same from any working folder."""
    location = folder if re.match(r"[a-z][a-z0-9+.-]*:", folder) else os.path.abspath(folder)
    return hashlib.sha1(location.encode()).hexdigest()[:16]
