"""Where jobs write: the shared folder the cluster names in ``spark.checkpoint.dir``.

Jobs that write tables, checkpoints or streaming state place them under that folder, which
every executor can reach, so a lost executor never takes written work with it. Each run gets
a fresh subfolder; nothing outside a folder the run made itself is ever removed.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir``. When it is unset and Spark runs in local mode (a single
    machine, as in tests), a new temporary folder is made and set as the checkpoint folder;
    on a cluster an unset folder is an error, since a machine-local folder would be lost
    with its executor.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="txnrisk-")
    spark.conf.set(CHECKPOINT_DIR_KEY, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared folder; returns that folder."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/txnrisk/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back from storage.

    Reading back cuts the lineage: later steps start from the written files, and a retry
    after a lost executor recomputes nothing upstream of the write. An existing table at
    ``path`` is an error rather than silently replaced.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
