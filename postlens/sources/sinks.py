"""Output locations and writers.

Outputs are never deleted in place. A job that "replaces" its earlier output
writes a new version folder next to the old ones and marks it complete;
readers take the newest complete version. This keeps reruns safe on a shared
file system and leaves clean-up of old versions to the operator.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION_PREFIX = "v-"
_BATCH_PREFIX = "batch="


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, checkpoints and outputs.

    Taken from ``spark.checkpoint.dir``, which a cluster points at shared
    storage. When it is unset, the SparkContext checkpoint folder is used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder for job outputs and checkpoints"
        )
    return root.rstrip("/")


def _stamp() -> str:
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"-{uuid.uuid4().hex[:12]}"


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work root for one run of ``job``."""
    return f"{work_root(spark)}/postlens/{job}/{_stamp()}"


def result_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder for what ``job`` makes of ``data_dir``: always the same, so a rerun replaces the result."""
    return f"{work_root(spark)}/postlens/{job}/of-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def complete_versions(spark: SparkSession, base: str, prefix: str = _VERSION_PREFIX) -> list[str]:
    """All complete version folders under ``base``, oldest first."""
    fs, jpath = _fs(spark, base)
    if not fs.exists(jpath):
        return []
    names = sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())
    return [f"{base}/{n}" for n in names if n.startswith(prefix) and _exists(spark, f"{base}/{n}/_SUCCESS")]


def latest_version(spark: SparkSession, base: str) -> str | None:
    """Newest complete version folder under ``base``, or None if there is none."""
    return next(reversed(complete_versions(spark, base)), None)


def read_parts(spark: SparkSession, base: str) -> DataFrame | None:
    """A table whose versions each hold new rows only: all of them together, or None."""
    folders = complete_versions(spark, base)
    return spark.read.parquet(*folders) if folders else None


def _next_number(spark: SparkSession, base: str) -> int:
    """One more than the highest version number under ``base``, complete or not."""
    fs, jpath = _fs(spark, base)
    names = [st.getPath().getName() for st in fs.listStatus(jpath)] if fs.exists(jpath) else []
    taken = [int(n[len(_VERSION_PREFIX) :]) for n in names if n.startswith(_VERSION_PREFIX) and n[len(_VERSION_PREFIX) :].isdigit()]
    return max(taken, default=0) + 1


def write_version(df: DataFrame, base: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new complete version under ``base`` and return its folder.

    Versions are numbered in order. Of two writers that take the same number at
    once, the second fails instead of hiding the work of the first.
    """
    target = f"{base.rstrip('/')}/{_VERSION_PREFIX}{_next_number(df.sparkSession, base):012d}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    return target


def write_batch(df: DataFrame, base: str, batch_id: int, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Write what a stream's micro-batch makes as a folder of its own.

    A batch that is repeated after a failure writes a further folder, which counts instead
    of the first.
    """
    target, attempt = f"{base}/{_BATCH_PREFIX}{batch_id:012d}", 0
    while _exists(df.sparkSession, f"{target}.{attempt:03d}"):
        attempt += 1
    df.write.mode("errorifexists").format(fmt).partitionBy(*partition_by or []).save(f"{target}.{attempt:03d}")


def read_batches(spark: SparkSession, base: str, fmt: str = "parquet", schema: str | None = None) -> DataFrame:
    """What all micro-batches have written under ``base``, each once.

    With ``schema`` only its columns are read, and there may be no batch yet; without, folders
    such as ``batch`` are columns too.
    """
    newest = {folder.rpartition(".")[0]: folder for folder in complete_versions(spark, base, _BATCH_PREFIX)}
    if schema is None:
        return spark.read.format(fmt).option("basePath", base).load(list(newest.values()))
    return spark.read.format(fmt).schema(schema).load(list(newest.values())) if newest else spark.createDataFrame([], schema)


def newest_of_each(spark: SparkSession, base: str, prefix: str) -> dict[str, str]:
    """For each subfolder name with ``prefix``, where it stands in the newest batch that wrote it."""
    found = {}
    for version in complete_versions(spark, base, _BATCH_PREFIX):
        fs, jpath = _fs(spark, version)
        names = [st.getPath().getName() for st in fs.listStatus(jpath)]
        found |= {n: f"{version}/{n}" for n in names if n.startswith(prefix)}
    return found


def read_latest(spark: SparkSession, base: str, fmt: str = "parquet", schema=None) -> DataFrame | None:
    """The newest complete version under ``base``, or None when nothing was written."""
    folder = latest_version(spark, base)
    if folder is None:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(folder)


def write_ordered_text(lines: DataFrame, base: str, order: list[str], line_col: str = "line") -> str:
    """Write a report as UTF-8 text with its lines in ``order``, as a new version.

    Lines are range-partitioned on the first ordering column and sorted within
    each partition, so the part files read in name order give the whole report
    in order, while every executor writes its own part in parallel. Rows that
    share the first ordering column (one report block) land in one part file
    and stay contiguous.
    """
    first = order[0]
    n = lines.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ordered = lines.repartitionByRange(int(n), first).sortWithinPartitions(*order)
    return write_version(ordered.select(line_col), base, fmt="text")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the work root and return a DataFrame reading it.

    Used where a plan reads the same derived rows in several branches: the
    expensive upstream work (reading and parsing the feed) runs once, the
    lineage is cut at a table on shared storage, and a lost executor costs a
    re-read of that table rather than a re-parse of the feed.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, f"staging/{name}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
