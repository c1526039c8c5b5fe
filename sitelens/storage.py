"""Where jobs keep their tables and checkpoints.

Jobs write into the shared folder the cluster names in
``spark.checkpoint.dir``; it is read from the session.  Only a local session
without that setting gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which is the same in every session.

    Spark's own checkpoint folder lies below it and is new in each session, so
    it only serves where that setting is missing.  A local session with neither
    gets a scratch folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not (context.master or "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="sitelens-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    return checkpoint_root(spark)


def job_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """Default output folder of a job over one source, under the checkpoint root.

    The folder is keyed by a digest of the source path, so jobs that read back
    their own earlier output (merges, upserts) never mix tables built from
    different sources.
    """
    key = hashlib.sha256(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/sitelens/{job}/{key}"


def new_version() -> str:
    """A sortable, unique version name for a table snapshot."""
    return f"v{time.strftime('%Y%m%d%H%M%S', time.gmtime())}{int(time.time() * 1000) % 1000:03d}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write a complete new version of a table; readers see it once committed.

    Data goes to its own folder ``table_dir/data/<version>``; only after that
    write has finished is a one-row record appended to ``table_dir/commits``.
    ``read_snapshot`` reads the newest committed version, so a failed or
    running write is never read and replacing the table is atomic for readers.
    """
    version = new_version()
    path = f"{table_dir.rstrip('/')}/data/{version}"
    df.write.mode("error").partitionBy(*partition_by or ()).parquet(path)
    _publish(df.sparkSession, table_dir, version, path)
    return path


def _publish(spark: SparkSession, table_dir: str, version: str, path: str) -> None:
    record = spark.createDataFrame([(version, path)], "version string, path string")
    record.coalesce(1).write.mode("append").json(f"{table_dir.rstrip('/')}/commits")


def write_checked(checked: DataFrame, out_dir: str, table: str, partition_by: list[str]) -> str:
    """Write rows without a ``reason`` as ``table`` and the others as ``quarantine``, computing them once.

    Returns the folder of the accepted rows, which have a null ``reason``.  Both
    tables are published like those of ``write_snapshot`` and are partitioned alike.
    """
    spark, version = checked.sparkSession, new_version()
    path = f"{out_dir.rstrip('/')}/data/{version}"
    checked.withColumn("accepted", F.col("reason").isNull()).write.mode("error").partitionBy("accepted", *partition_by).parquet(path)
    nothing = spark.createDataFrame([], checked.schema)
    for name, accepted in (("quarantine", "false"), (table, "true")):
        # A file without rows gives a table its columns where no row went to it.
        nothing.write.mode("append").parquet(f"{path}/accepted={accepted}")
        _publish(spark, f"{out_dir.rstrip('/')}/{name}", version, f"{path}/accepted={accepted}")
    return f"{path}/accepted=true"


def latest_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the newest committed version of a table, or None."""
    try:
        commits = spark.read.schema("version string, path string").json(f"{table_dir.rstrip('/')}/commits")
        row = commits.orderBy(F.col("version").desc()).select("path").first()
    except Exception as exc:  # no commit log yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return None if row is None else row["path"]


def read_snapshot(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    path = latest_snapshot(spark, table_dir)
    if path is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def overwrite_partitions(df: DataFrame, table_dir: str, partition_by: list[str]) -> None:
    """Write ``df`` partitioned, replacing only the partitions it contains."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(table_dir)
    )
