"""Session settings and per-run working folders.

Every job pins the session time zone to UTC, because wall-time columns are stored
without a zone and the date cascades must not move with the host's zone.

Jobs that write tables or checkpoints put them under the shared folder the cluster
names in ``spark.checkpoint.dir``. Only when that setting is absent (a local session
or a test) does :func:`shared_dir` make a private folder and register it.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def utc_session(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no UI."""
    spark = (
        SparkSession.builder.master(master)
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.speculation", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    try:
        sc_dir = spark.sparkContext.getCheckpointDir()
    except Exception:  # a remote session has no SparkContext
        sc_dir = None
    return sc_dir or None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When neither is
    set, a private folder is created and registered, which is only right for a local
    session.
    """
    found = _configured_checkpoint_dir(spark)
    if found:
        try:
            if not spark.sparkContext.getCheckpointDir():
                spark.sparkContext.setCheckpointDir(found)
        except Exception:  # a remote session has no SparkContext
            pass
        return found.rstrip("/")
    master = spark.conf.get("spark.master", "local")
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="tidemark-")
    spark.conf.set("spark.checkpoint.dir", local)
    try:
        spark.sparkContext.setCheckpointDir(local)
    except Exception:
        pass
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def table_path(sf_dir: str, table: str) -> str:
    """Location of an input table stored as ``<folder>/<table>.parquet``."""
    return f"{sf_dir.rstrip('/')}/{table}.parquet"


def spread(df):
    """Round-robin ``df`` over all cores when its source yields fewer splits than cores.

    Sources stored as one unsplittable block (a single row group) would otherwise parse in
    one task; large inputs already have more splits than cores and pass through unchanged.
    """
    spark = df.sparkSession
    try:
        cores = spark.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # a remote session exposes neither
        return df
    if splits >= cores:
        return df
    return df.repartition(cores)
