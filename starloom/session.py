"""Session and workspace helpers.

Jobs that write tables or cut lineage need a folder every executor can reach. That is the
folder the cluster names in ``spark.checkpoint.dir``; it is read from the session, never
invented. Only a local-mode session (tests, a laptop) without that setting gets a fresh
private folder.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def get_session(app_name: str = "starloom", master: str | None = None, **conf: str) -> SparkSession:
    """Build or reuse a session with settings suited to these jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses ``spark.checkpoint.dir`` when the cluster sets it. A local-mode session without it
    gets a new private folder, which is then also registered as the checkpoint folder.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        return configured.rstrip("/")
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        # setCheckpointDir adds a random child folder; tables go beside it.
        return existing.rstrip("/").rsplit("/", 1)[0]
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="starloom-")
    spark.sparkContext.setCheckpointDir(os.path.join(local, "checkpoints"))
    return local


#: Names of the folders that this process has made; each holds random digits, so none occurs twice.
_made: set[str] = set()


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    safe = re.sub(r"[^A-Za-z0-9_]", "_", purpose)
    name = f"{safe}-{uuid.uuid4().hex[:12]}"
    _made.add(name)
    return f"{shared_dir(spark)}/{name}"


def made_in_this_run(path: str) -> bool:
    """Whether a path lies in a folder from :func:`new_run_dir` of this process."""
    return not _made.isdisjoint(path.split("/"))


def new_database(spark: SparkSession, purpose: str) -> str:
    """Create a new, empty database stored under the shared folder and return its name."""
    safe = re.sub(r"[^A-Za-z0-9_]", "_", purpose).lower()
    name = f"{safe}_{uuid.uuid4().hex[:10]}"
    location = f"{shared_dir(spark)}/warehouse/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name
