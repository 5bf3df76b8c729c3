"""Shared storage for tables that jobs write and read back.

Jobs write into the folder the cluster names in ``spark.checkpoint.dir``; it
must be shared storage visible to every executor.  Only a single-process local
session without that setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="strata-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
        root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``, unique across runs and drivers."""
    return "/".join((shared_root(spark).rstrip("/"), "strata", job, uuid.uuid4().hex))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then read files that outlive any executor instead of computing
    the plan again.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_if_large(df: DataFrame, job: str) -> DataFrame:
    """``df`` as it is where the planner can broadcast it by its estimated size, else stored."""
    limit = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return df if int(size) <= limit else stored(df, job)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``; errors of the storage are raised, not read as "no"."""
    jvm = spark.sparkContext._jvm
    location = jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location)


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job has written in this run and no longer needs."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(location, True)
