"""Session-level settings shared by the jobs: where to keep models and lineage cuts."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Reliable checkpoints, saved models and streaming progress all live under it,
    so that every executor sees them and a lost executor can be recovered.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root is None:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root


JOB_DIR_CONF = "spark.ferrule.jobDir"


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """A stable folder for one job over one input folder (models, outputs, progress).

    It lives under ``spark.ferrule.jobDir`` when that is set (set it to resume
    jobs and streams across sessions), otherwise under this session's reliable
    checkpoint folder."""
    key = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    root = spark.conf.get(JOB_DIR_CONF, None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/ferrule/{job}/{key}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists on the cluster file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when the path is a folder on the cluster file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def image_batches(df: DataFrame) -> DataFrame:
    """The same table; from now on its session hands Python workers 256 rows at a time at most.

    Spark's default of 10,000 rows suits numbers. As many images, each with thousands of values,
    take gigabytes in the workers of an executor."""
    conf, name = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= 256:
        conf.set(name, "256")
    return df
