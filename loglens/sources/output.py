"""Where jobs put the tables and files they write.

A caller may always pass an explicit folder. Otherwise a job writes below the
shared folder the cluster names in ``spark.checkpoint.dir`` (read from the
session). Each job uses its own fixed sub-folder there, so a rerun replaces its
earlier output; intermediate tables of one run get a folder of their own.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_ROOT_NAME = "loglens"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output and lineage cuts.

    Reads ``spark.checkpoint.dir``. Where it is unset, a session that runs on one
    machine gets a temporary checkpoint folder of its own; a cluster must name a
    folder that all its machines see.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a shared folder, or pass an output folder")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loglens-"))
    return spark.sparkContext.getCheckpointDir()


def job_folder(spark: SparkSession, job: str, input_key: str = "", out_dir: str | None = None) -> str:
    """``out_dir`` if given, else the job's own folder below the shared root.

    ``input_key`` (such as the input folder) selects a sub-folder, so runs over
    different inputs never share output or streaming checkpoints.
    """
    if out_dir:
        return out_dir
    folder = os.path.join(shared_root(spark), _ROOT_NAME, job)
    if input_key:
        folder = os.path.join(folder, hashlib.sha1(input_key.encode("utf-8")).hexdigest()[:12])
    return folder


def is_complete(spark: SparkSession, table: str) -> bool:
    """Whether Spark has written the table to its end at least once."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(table, "_SUCCESS"))
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def written(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """``df`` written once as a table in the shared folder and read back.

    Cuts the lineage: later reads neither compute ``df`` again nor depend on the
    executors that did. Every call writes a new folder below ``intermediate``,
    which whoever owns the shared folder may clear between runs.
    """
    spark = df.sparkSession
    path = os.path.join(shared_root(spark), _ROOT_NAME, "intermediate", f"{name}-{uuid.uuid4().hex}")
    df.write.partitionBy(*partition_by or []).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
