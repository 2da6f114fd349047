"""The raw document tree: one JSON document per file, in year folders below a root.

A tree is read as a DataFrame with the columns of Spark's ``binaryFile`` source:
``path, modification_time, length, content``. ``read_document_tree`` reads a real tree;
every operator takes such a DataFrame, however it was obtained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parquetry.functions import paths as P

FILE_COLUMNS = ("path", "modification_time", "length", "content")


def read_document_tree(
    spark: SparkSession, root: str, glob: str | None = None, year: int | str | None = None
) -> DataFrame:
    """List and read every file below ``root`` (only below ``<root>/<year>/`` when a year is given).

    Giving the year lists just that folder, so converting one year never lists the
    rest of the tree. Content is read only by jobs that select it. Spark's file
    sources skip names starting with ``_`` or ``.`` and give no row for some zero-byte
    files; ``file_name_audit`` reports which files a tree holds of each kind.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(root if year is None else f"{root.rstrip('/')}/{year}/")
    return df.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


def files_under(files: DataFrame, root: str, year: str | int | None = None) -> DataFrame:
    """Files below ``root`` (and below ``<root><year>/`` when a year is given), with ``year``."""
    root = root if root.endswith("/") else root + "/"
    prefix = root if year is None else f"{root}{year}/"
    return files.where(P.under_root("path", prefix)).withColumn("year", P.year_segment("path", root))


def scan_documents(files: DataFrame, root: str, year: str | int | None = None) -> DataFrame:
    """Files that count as documents: below the root and named ``*.json`` (case-sensitive).

    Hidden names and zero-byte files are included; content is not examined.
    Columns: path, year, length, modification_time, content.
    """
    return files_under(files, root, year).where(P.is_json_name("path")).select(
        "path", "year", "length", "modification_time", "content"
    )


def tree_size_by_year(files: DataFrame, root: str) -> DataFrame:
    """Per year folder: all files, scanned documents, empty documents and bytes."""
    f = files_under(files, root).where(F.col("year").isNotNull())
    doc = P.is_json_name("path")
    return f.groupBy("year").agg(
        F.count("*").alias("n_files"),
        F.count_if(doc).alias("n_scanned"),
        F.count_if(doc & (F.col("length") == 0)).alias("n_empty"),
        F.sum("length").cast("bigint").alias("bytes"),
    )


def file_name_audit(files: DataFrame, root: str) -> DataFrame:
    """Per file below the root: scanned by the name rule, hidden from default scans, empty, suffix."""
    root = root if root.endswith("/") else root + "/"
    return files.where(P.under_root("path", root)).select(
        "path",
        P.is_json_name("path").alias("scanned"),
        P.is_hidden_below("path", root).alias("hidden"),
        (F.col("length") == 0).alias("empty"),
        P.name_suffix("path").alias("suffix"),
    )
