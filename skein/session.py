"""Session helpers: table loading and job output folders.

Job outputs go below the shared folder the cluster names in
``spark.checkpoint.dir`` so that every executor can reach them. When the
setting is missing (a local session, as in tests) a private folder is created
and registered as the checkpoint folder; on a cluster a missing setting is an
error, because a machine-local folder would be invisible to other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir``, else the folder already registered with
    ``SparkContext.setCheckpointDir``. A local session with neither gets a
    private folder registered as its checkpoint folder; on a cluster that is
    an error, since a machine-local folder is invisible to other executors.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skein-"))
    return sc.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable target; return it."""
    base = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder for one run of job ``name``."""
    return os.path.join(shared_dir(spark), "skein-jobs", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet under ``path`` and return it read back.

    Jobs that both write a side output and return their result use this so
    the plan runs once: later writes and the caller's actions read the copy.
    """
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def default_parallelism(spark: SparkSession) -> int:
    """Partition count for explicit repartitions: the shuffle partition setting."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
