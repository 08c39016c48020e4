"""Writing tables to the cluster's shared work folder.

The work folder is the session's ``spark.checkpoint.dir`` (or the SparkContext's
checkpoint directory), which a cluster points at shared storage.  Only a local
session with neither set gets a fresh temporary folder of its own.  Every job run
writes into a new folder named by the run, so runs never overwrite each other and
nothing outside a run's own folder is ever removed.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_LOCAL_WORK: dict[int, str] = {}


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and streaming checkpoints."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("Set spark.checkpoint.dir to a folder on shared storage before running jobs.")
    key = id(sc)
    if key not in _LOCAL_WORK:
        _LOCAL_WORK[key] = tempfile.mkdtemp(prefix="postingkit-work-")
        sc.setCheckpointDir(_LOCAL_WORK[key])
    return _LOCAL_WORK[key]


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name`` under the work folder."""
    run_id = f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
    return f"{work_dir(spark)}/postingkit/{name}/{run_id}"


def write_table(df: DataFrame, path: str, *, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the table read back.

    Reading the written table back cuts the lineage: later steps, and retries
    after a lost executor, start from the stored files.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_quarantine(rejected: DataFrame, name: str) -> DataFrame:
    """Store rejected rows (with their ``reason``) as a quarantine table of this run."""
    spark = rejected.sparkSession
    return write_table(rejected, run_folder(spark, name), partition_by=())


def latest_versions(df: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows equal in ``key`` and ``version`` must be copies; one of them is kept.
    The rank filter becomes a per-task group limit ahead of the shuffle.
    """
    order = Window.partitionBy(*key).orderBy(F.col(version).desc())
    return df.withColumn("_v", F.row_number().over(order)).where(F.col("_v") == 1).drop("_v")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def remove_table(spark: SparkSession, path: str) -> None:
    """Delete a table that the caller wrote earlier in the same run and that no later step reads."""
    p, fs = _hadoop_fs(spark, path)
    fs.delete(p, True)


def _version_folders(spark: SparkSession, table: str) -> list[tuple[int, bool]]:
    """``(number, committed)`` for every ``v=N`` folder of a versioned table."""
    root, fs = _hadoop_fs(spark, table)
    if not fs.exists(root):
        return []
    path_cls = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            found.append((int(name[2:]), bool(fs.exists(path_cls(status.getPath(), "_SUCCESS")))))
    return sorted(found)


def committed_versions(spark: SparkSession, table: str) -> list[str]:
    """Committed version folders of a versioned table, oldest first."""
    return [f"v={n}" for n, done in _version_folders(spark, table) if done]


def upsert_latest(
    spark: SparkSession, table: str, updates: DataFrame, key: Sequence[str], version: str
) -> DataFrame:
    """Merge ``updates`` into the versioned table at ``table``; return the new current rows.

    A row replaces the stored row of its ``key`` only when its ``version`` is
    later, so a late-arriving older version never wins.  Each merge writes a new
    version folder (``v=N``, committed by its ``_SUCCESS`` marker); readers and
    later merges use the latest committed one, so a merge that dies half-way
    leaves the previous version current and is simply superseded.
    """
    versions = committed_versions(spark, table)
    merged = updates
    if versions:
        current = spark.read.parquet(f"{table}/{versions[-1]}")
        merged = current.unionByName(updates)
    # A folder left by a merge that died is never reused or removed: take the next free number.
    nxt = max((n for n, _ in _version_folders(spark, table)), default=0) + 1
    return write_table(latest_versions(merged, key, version), f"{table}/v={nxt}")


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The latest committed version of a table written by :func:`upsert_latest`."""
    versions = committed_versions(spark, table)
    if not versions:
        raise FileNotFoundError(f"no committed version under {table}")
    return spark.read.parquet(f"{table}/{versions[-1]}")


# ------------------------------------------------------------- committed attempts


def _committed_attempts(spark: SparkSession, folder: str) -> list[str]:
    """Committed ``attempt=*`` subfolders of ``folder`` (with a ``_SUCCESS`` marker), by name."""
    root, fs = _hadoop_fs(spark, folder)
    if not fs.exists(root):
        return []
    path_cls = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("attempt=") and fs.exists(path_cls(status.getPath(), "_SUCCESS")):
            out.append(f"{folder}/{name}")
    return sorted(out)


def write_once(df: DataFrame, folder: str) -> str:
    """Write ``df`` under ``folder`` unless a committed copy is already there; return its path.

    Each attempt gets its own ``attempt=<id>`` subfolder, so a retry never removes
    what an earlier attempt left; readers take the first committed attempt.  Use
    it for outputs that must be written exactly once per logical unit (a
    streaming batch, a snapshot) while their content is the same on every attempt.
    """
    spark = df.sparkSession
    done = _committed_attempts(spark, folder)
    if done:
        return done[0]
    path = f"{folder}/attempt={time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def numbered_folders(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Numbers ``N`` of the ``<prefix>N`` subfolders of ``root``, ascending."""
    base, fs = _hadoop_fs(spark, root)
    if not fs.exists(base):
        return []
    nums = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if name.startswith(prefix) and name[len(prefix):].isdigit():
            nums.append(int(name[len(prefix):]))
    return sorted(nums)


def first_committed(spark: SparkSession, folder: str) -> str | None:
    """The first committed attempt under ``folder``, or None."""
    done = _committed_attempts(spark, folder)
    return done[0] if done else None
