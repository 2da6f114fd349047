"""Streams of arriving files, read from a landing folder of Parquet files.

Each Parquet file in the folder holds rows shaped like a file listing
(``path, modification_time, length, content``) or an archive listing
(``archive_uri, modification_time, length, content``). New files are picked up as
they land; the checkpoint records which were processed, so a restart neither loses
nor repeats one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("archive_uri", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def read_stream(
    spark: SparkSession, source: str, schema: T.StructType = FILE_SCHEMA, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the rows of Parquet files landing under ``source`` (a folder or a glob)."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source)
