"""Snappy Parquet datasets written by Spark, locally or to an object store.

A dataset is a folder of parts, ``<root>/<year>.parquet/``. Spark's commit protocol
makes a write all-or-nothing at the folder level; an existing target is refused unless
``overwrite`` is asked for.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from parquetry import schema as S


def dataset_path(root: str, year: int | str) -> str:
    """``<root>/<year>.parquet``."""
    return f"{root.rstrip('/')}/{year}.parquet"


def object_store_dataset_uri(bucket: str, year: int | str, prefix: str = S.DEFAULT_OUTPUT_PREFIX) -> str:
    """``s3://<bucket>/<prefix><year>.parquet``; a non-empty prefix gains a trailing ``/``."""
    p = prefix or ""
    if p and not p.endswith("/"):
        p += "/"
    return f"s3://{bucket}/{p}{year}.parquet"


def write_dataset(
    df: DataFrame,
    uri: str,
    overwrite: bool = False,
    single_file: bool = False,
    row_group_rows: int | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``df`` as Snappy Parquet under ``uri``.

    ``single_file`` writes one part: a final one-partition exchange, so the stages
    before it stay parallel. ``row_group_rows`` caps rows per row group.
    """
    out = df.repartition(1) if single_file else df
    w = out.write.mode("overwrite" if overwrite else "errorifexists").option("compression", "snappy")
    if row_group_rows:
        w = w.option("parquet.block.row.count.limit", str(row_group_rows))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(uri)


def filesystem(spark: SparkSession, uri: str):
    """The Hadoop file system of ``uri``, the path itself, and the JVM gateway."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a path this job wrote (a metadata operation on HDFS and local file systems)."""
    fs, s, jvm = filesystem(spark, src)
    d = jvm.org.apache.hadoop.fs.Path(dst)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def path_exists(spark: SparkSession, uri: str) -> bool:
    """True when something exists at ``uri``."""
    fs, p, _ = filesystem(spark, uri)
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, uri: str) -> None:
    """Remove a folder the calling job created in the same run (a staging folder)."""
    fs, p, _ = filesystem(spark, uri)
    fs.delete(p, True)


def list_dirs(spark: SparkSession, uri: str) -> list[str]:
    """Names of the folders directly inside ``uri`` (a small listing of one level)."""
    fs, p, _ = filesystem(spark, uri)
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def publish(spark: SparkSession, source: str, target: str, overwrite: bool = False) -> int:
    """Copy the rows of the top-level Parquet parts of ``source`` to a dataset at ``target``.

    Subfolders and other files are ignored; a source without parts is refused. Rows are
    preserved, part names and bytes are Spark's. Returns the number of rows published.
    """
    fs, p, _ = filesystem(spark, source)
    parts = [st.getPath().toString() for st in fs.listStatus(p) if st.isFile() and st.getPath().getName().endswith(".parquet")]
    if not parts:
        raise ValueError(f"refusing to publish {source!r}: no top-level Parquet parts")
    df = spark.read.parquet(*parts)
    write_dataset(df, target, overwrite=overwrite)
    return spark.read.parquet(target).count()


def write_once(df: DataFrame, target: str) -> bool:
    """Write ``df`` to ``target`` unless a complete copy is already there; True when written.

    The rows go to a hidden staging folder beside the target (``_staging-<id>``, which
    Spark's readers skip) and are renamed into place, so ``target`` appears whole or not
    at all. A replayed write finds the target and does nothing; nothing is deleted.
    """
    spark = df.sparkSession
    if path_exists(spark, target):
        return False
    parent, name = target.rstrip("/").rsplit("/", 1)
    staging = f"{parent}/_staging-{name}-{uuid.uuid4().hex[:12]}"
    write_dataset(df, staging)
    if path_exists(spark, target):
        return False
    rename(spark, staging, target)
    return True
