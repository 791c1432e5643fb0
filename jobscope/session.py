"""Helpers that read settings from the caller's SparkSession.

Operators never change session settings.  Jobs that must write durable state
(streaming checkpoints, published tables) put it under the shared folder the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises if the session has none: durable job state must not fall back to a
    folder that only one machine can see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor "
            "can reach (for example on HDFS or object storage)"
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's durable state under the checkpoint root."""
    return posixpath.join(checkpoint_root(spark), "jobscope", *parts)


def fresh_job_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job under the checkpoint root."""
    return job_folder(spark, f"{name}-{uuid.uuid4().hex}")


def use_checkpoint_root(spark: SparkSession) -> str:
    """Makes ``DataFrame.checkpoint`` write under the checkpoint root when the
    SparkContext has no checkpoint folder yet; returns the folder in use."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(checkpoint_root(spark))
    return sc.getCheckpointDir()


def stored(df: DataFrame, name: str = "step") -> DataFrame:
    """``df`` written to a new job folder and read again.

    This cuts the lineage as a checkpoint does, computes ``df`` only once and
    tells Spark the table's true size.  A checkpoint keeps the estimate; in a
    loop of joins estimates multiply into numbers that fill the driver's memory.
    """
    path = fresh_job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
