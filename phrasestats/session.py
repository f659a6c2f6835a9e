"""Spark session defaults and shared-folder helpers.

The jobs rely on adaptive query execution: it coalesces small shuffle
partitions, turns a sort-merge join into a broadcast join when the measured
side is small, and splits skewed join partitions.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Sequence
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def create_session(
    app_name: str = "phrasestats",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the defaults the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local-mode session without one gets a private folder,
    since a machine-local folder is not visible to other executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        _ensure_context_checkpoint(spark, conf_dir)
        return conf_dir.rstrip("/")
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get().rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="phrasestats-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder, for one run's tables."""
    return f"{shared_dir(spark)}/phrasestats/{label}-{uuid.uuid4().hex[:12]}"


def _ensure_context_checkpoint(spark: SparkSession, path: str) -> None:
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(path)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder this library created in the same run."""
    fs, jpath = _fs_and_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder (empty when it is missing)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or replace a small marker file; a stop at any moment leaves the old one or the new one whole."""
    partial = f"{path}.{uuid.uuid4().hex[:8]}"
    fs, jpath = _fs_and_path(spark, partial)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(jpath), fs.makeQualified(hadoop.Path(path)), options)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used by Python tools."""
    return path[len("file:"):] if path.startswith("file:") else os.fspath(path)


#: Folders that ``stage_table`` wrote within the current ``stage_result``.
_on_the_way: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


def stage_result(spark: SparkSession, make: Callable[[], DataFrame], label: str) -> DataFrame:
    """Stage the table that ``make`` returns, and delete the tables staged on the way to it.

    For steps whose result is small beside what they had to write for it.
    """
    made: list[str] = []
    token = _on_the_way.set(made)
    try:
        result = stage_table(make(), label)
        made.pop()
    finally:
        _on_the_way.reset(token)
        for path in made:
            delete_own_path(spark, path)
    return result


def stage_table(
    df: DataFrame, label: str, partition_by: Sequence[str] = (), options: dict[str, str] | None = None
) -> DataFrame:
    """Write ``df`` once as Parquet (with the writer's ``options``) under the shared folder and read it back.

    Later steps that use the result several times then read the written
    table instead of recomputing it, and a lost executor only redoes the
    steps after it.  The folder is new for each call.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    writer = df.write.mode("errorifexists").options(**options or {})
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if (made := _on_the_way.get()) is not None:
        made.append(path)
    writer.parquet(path)
    return spark.read.parquet(path)
