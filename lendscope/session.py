"""Session set-up and the shared storage folder for job outputs.

Jobs write reports and intermediate tables under a shared folder so that
lost executors never take results with them. The folder comes from the
session: ``lendscope.output.dir`` when set, else ``spark.checkpoint.dir``
(the cluster's shared checkpoint location). Only when neither is set, as in
a local test session, is a fresh folder created and registered as the
checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "lendscope.output.dir"


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "lendscope") -> SparkSession:
    """A session with the settings the jobs are designed for.

    Adaptive execution re-plans joins and partition counts from runtime
    sizes (small join sides become broadcasts after their size is measured)
    and splits skewed partitions, which matters because one lender holds a
    large share of all applications.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (b.config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.execution.arrow.pyspark.enabled", "true")
         .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for outputs and lineage cuts, creating a local one
    only when the session names none."""
    conf = spark.conf
    out = conf.get(OUTPUT_CONF, None)
    if out:
        return out.rstrip("/")
    ckpt = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not ckpt:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {OUTPUT_CONF} or spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lendscope-"))
        ckpt = spark.sparkContext.getCheckpointDir()
    return ckpt.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex[:12]}"
