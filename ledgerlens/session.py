"""Session helpers: the shared working folder and a local session for tools."""

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder named by ``spark.checkpoint.dir``.

    Jobs that must write intermediate tables (reliable checkpoints, staged
    outputs, streaming checkpoints) put them here, never on a machine-local
    disk, so that a lost executor or a restarted driver can still read them.
    With a local master every executor shares the machine's disk, so when
    the setting is absent there a fresh folder is made and registered; on a
    cluster the setting is required.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set: name a shared folder for checkpoints")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-checkpoints-"))
        folder = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/ledgerlens/{job}/{uuid.uuid4().hex}"


def local_session(app_name: str = "ledgerlens", cores: str = "*", checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and partition counts from runtime
    sizes and splits skewed shuffle partitions; the session time zone is
    UTC so dates derived from timestamps do not depend on the machine.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()
