"""Session helpers: sensible defaults and a shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every crashkit job relies on: UTC time arithmetic, adaptive
# execution (runtime coalescing, skew splitting, broadcast conversion behind
# the size threshold) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "crashkit",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with crashkit's defaults.

    On a cluster pass ``master=None`` and let ``spark-submit`` decide; the
    caller's ``conf`` wins over the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or from the context's checkpoint
    directory. Jobs that need to cut lineage or keep state write below it, so
    the folder must be visible to every executor (HDFS, S3, a shared mount).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder every "
            "executor can reach"
        )
    return root.rstrip("/")


def work_root(spark: SparkSession) -> str:
    """Where jobs write their tables when the caller names no location: below
    the checkpoint folder, else below the session's warehouse folder (both
    are locations the cluster configuration names)."""
    try:
        return checkpoint_root(spark)
    except ValueError:
        return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``sparkContext.checkpoint`` writes below the shared folder."""
    if spark.sparkContext.getCheckpointDir():
        return spark.sparkContext.getCheckpointDir()
    root = work_root(spark)
    spark.sparkContext.setCheckpointDir(f"{root}/crashkit/_rdd_checkpoints")
    return root


def work_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the checkpoint root."""
    return f"{work_root(spark)}/crashkit/{job}/{uuid.uuid4().hex}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run (for
    example a superseded snapshot), through Hadoop's file system API so it
    works on any storage the cluster uses."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(jpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through Hadoop's file system API: to a
    temporary name first, then renamed into place."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    final = jvm.org.apache.hadoop.fs.Path(path)
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    fs = final.getFileSystem(conf)
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    fs.delete(final, False)
    fs.rename(tmp, final)
