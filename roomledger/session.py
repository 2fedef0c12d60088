"""Spark session settings and shared storage locations.

The jobs assume a UTC session with adaptive query execution on.  Where a job
has to materialise data (checkpoints, staging of partition rewrites, output
tables) it uses locations the cluster already names: ``spark.checkpoint.dir``
for lineage cuts and ``spark.sql.warehouse.dir`` for tables.  A fallback is
only chosen when the session leaves a setting unset.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

#: Session settings every job relies on.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
}

#: Session key that overrides where output tables are written.
OUTPUT_DIR_KEY = "roomledger.output.dir"


def create_session(app_name: str = "roomledger", master: str | None = None,
                   shuffle_partitions: int | None = None,
                   extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs rely on to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


def _join(base: str, *parts: str) -> str:
    base = base.rstrip("/")
    return "/".join([base, *parts])


def output_root(spark: SparkSession) -> str:
    """Root folder for the tables the jobs write.

    ``roomledger.output.dir`` wins when set; otherwise a folder inside the
    session's warehouse directory, which on a cluster is shared storage.
    """
    explicit = spark.conf.get(OUTPUT_DIR_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return _join(warehouse, "roomledger")


def namespace_for(source_dir: str) -> str:
    """A stable folder name for the outputs built from one input folder."""
    base = os.path.basename(source_dir.rstrip("/")) or "root"
    digest = hashlib.md5(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


def table_location(spark: SparkSession, source_dir: str, table: str) -> str:
    """Where the table built from ``source_dir`` lives."""
    return _join(output_root(spark), namespace_for(source_dir), table)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing one only if it is unset.

    The fallback lies inside the warehouse directory so that it is shared by
    all executors, never on one machine's local disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    target = configured or _join(output_root(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target
