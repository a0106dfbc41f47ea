"""Session helpers: where jobs may write, and a session for command-line runs and tests."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must materialise data (curated tables, stream progress, lineage cuts) write under
    it. Only a local session without the setting gets a fresh temporary folder, which is then
    also registered as the checkpoint folder; a cluster session without it is an error, since
    machine-local folders do not survive the loss of an executor."""
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if base:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(base)
        return base.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage visible to all executors"
        )
    base = tempfile.mkdtemp(prefix="veredas-")
    spark.conf.set(CHECKPOINT_CONF, base)
    spark.sparkContext.setCheckpointDir(base)
    return base


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one run of a job under the shared root."""
    return f"{shared_root(spark)}/veredas/{purpose}/{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str, source_dir: str) -> str:
    """The folder under the shared root where a job over ``source_dir`` keeps its progress and
    output, the same each time: a later call resumes or replaces what is there."""
    source = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/veredas/{job}/{source}"


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session with the settings the jobs are tuned for: AQE on (coalescing and skew
    joins), UTC, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("veredas")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
