"""Session settings and the shared work folder.

Jobs that cut lineage, land intermediate tables or keep streaming checkpoints write under
the folder the cluster names in ``spark.checkpoint.dir``. That folder must be shared by
all executors (HDFS, an object store, a network mount); a machine-local folder would be
lost with its executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_ZONE = "UTC"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC so that every timestamp is read and cut in UTC."""
    spark.conf.set("spark.sql.session.timeZone", SESSION_ZONE)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, registered with the SparkContext.

    ``spark.checkpoint.dir`` (or a folder already set on the context) wins. Only when none
    is set does the job use ``_checkpoints`` below the warehouse folder, which a cluster
    keeps on shared storage.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job's own output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote itself in this run, on whatever file system holds it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and return the truncated plan.

    Used inside iterative graph loops so that each round's plan stays short and a lost
    executor does not force a recomputation from the first round.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
