"""Session settings and the shared work folder.

Jobs that must write (tables, checkpoints, stream progress) put their files under one shared folder. On a cluster
that folder is the one named by ``spark.checkpoint.dir``; ``spark.procurelens.work.dir`` overrides it. When neither
is set, a local session uses its warehouse folder; on a cluster that is an error.

Nothing in the library deletes or overwrites data it did not create in the same run: every job writes into a
folder that did not exist before (``new_run_dir``), and writers that take a path fail when it already exists.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_KEY = "spark.procurelens.work.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "procurelens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def work_root(spark: SparkSession) -> str:
    """The shared folder under which jobs write their tables and progress."""
    for key in (WORK_DIR_KEY, "spark.checkpoint.dir"):
        value = _conf(spark, key)
        if value:
            return value.rstrip("/")
    checkpoint_dir = _context_checkpoint_dir(spark)
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not (_conf(spark, "spark.master") or "local").startswith("local"):
        raise ValueError(f"Set spark.checkpoint.dir or {WORK_DIR_KEY} to a folder that the driver and all executors share")
    return _conf(spark, "spark.sql.warehouse.dir").rstrip("/") + "/procurelens_work"


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder that no earlier run used, for one run of one job."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Keep the cluster's checkpoint folder when it has one; otherwise put one under the work folder."""
    current = _context_checkpoint_dir(spark)
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir")
    target = configured or f"{work_root(spark)}/checkpoints"
    try:
        spark.sparkContext.setCheckpointDir(target)
    except Exception:
        spark.conf.set("spark.checkpoint.dir", target)
    return target


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage.

    Used where a later step must see exactly the same rows in the same partitions as an earlier one (range
    boundaries, partition-local positions), also when executors are lost and stages are recomputed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
