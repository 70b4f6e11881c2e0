"""Session helpers: sane defaults and the shared folder jobs write into."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "pitchcast",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs rely on.

    Timestamps are handled in UTC, AQE is on (runtime broadcast decisions,
    partition coalescing and skew-join splitting), and Arrow is enabled for the
    few Python steps. ``master`` is left to the launcher unless given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


WAREHOUSE_CONF = "spark.sql.warehouse.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder jobs write their tables, models and checkpoints to.

    It is the folder named by ``spark.checkpoint.dir`` (or the context's
    checkpoint folder). When neither is set, a sub-folder of the session's
    table warehouse is used, which a cluster keeps on shared storage; a
    machine-local temporary folder would not survive the loss of an executor.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get(WAREHOUSE_CONF, None)
        if not warehouse:
            raise RuntimeError(
                f"neither {CHECKPOINT_CONF} nor {WAREHOUSE_CONF} is set: give the "
                "session a shared folder for job outputs, models and checkpoints")
        path = warehouse.rstrip("/") + "/_pitchcast_work"
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/pitchcast/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint()`` at the shared folder if it is not yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/pitchcast/_lineage")


def materialize(spark: SparkSession, df: DataFrame, job: str, name: str) -> DataFrame:
    """Write ``df`` once as a table below the shared folder and read it back.

    Used where several branches of one job read the same expensive rows (for
    example decoded topic records): the work runs once, the lineage is cut at
    a durable table, and each branch reads narrow columnar data instead.
    """
    path = f"{run_dir(spark, job)}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
