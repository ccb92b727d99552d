"""Session helpers: the shared work folder and a session builder for command-line runs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables, zones and stream checkpoints.

    It is the folder named by ``spark.checkpoint.dir``. Only a local-mode session without
    that setting gets a fresh temporary folder of its own; a cluster session without it is
    an error, because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        folder = tempfile.mkdtemp(prefix="farelake-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/farelake/{job}/{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str) -> str:
    """Where ``job`` keeps its zones, tables and stream checkpoints.

    With ``spark.farelake.output.dir`` it is always the same folder there: the next run replaces
    a zone, merges into a table or resumes a stream. Without it every run gets a new folder.
    """
    folder = spark.conf.get("spark.farelake.output.dir", None)
    return f"{folder.rstrip('/')}/{job}" if folder else scratch(spark, job)


def build_session(app_name: str = "farelake", master: str | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution on, for scripts and command-line use."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
