"""Shared steps of the corpus operators: intermediate tables and row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parquetry.session import scratch_path


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor, instead of repeating the work.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """One number per (doc_id, text), so rows that share an id but not a text stay apart."""
    return F.xxhash64("doc_id", "text")



def running_total(df: DataFrame, order: list[str], weight: str, name: str) -> DataFrame:
    """Add ``before``: the sum of ``weight`` over all rows that precede a row in ``order``.

    Rows are dealt into ranges of the order and written once; a range needs only the sum of
    the ranges before it, so no task sees more than one range. ``order`` should tell rows
    apart: rows that tie throughout share a range and stand in any order.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(df.repartitionByRange(n, *order).withColumn("range", F.spark_partition_id()), name)
    ranges = ranged.groupBy("range").agg(F.sum(weight).alias("sum"))  # one row per range
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("range", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("within", F.coalesce(F.sum(weight).over(within), F.lit(0)))
        .join(F.broadcast(ranges), "range")
        .withColumn("before", F.col("start") + F.col("within"))
        .drop("range", "start", "within")
    )


def utf8_bytes(data: bytes) -> tuple[bytes, bytes]:
    """Split bytes before an unfinished last character: valid UTF-8 (others replaced), and the rest."""
    cut = len(data)
    while cut > max(0, len(data) - 4) and data[cut - 1] & 0xC0 == 0x80:
        cut -= 1
    cut = cut - 1 if cut and data[cut - 1] >= 0xC0 else len(data)
    return data[:cut].decode("utf-8", "replace").encode(), data[cut:]


def only_rows(docs: DataFrame, keys: DataFrame, once: bool = False) -> DataFrame:
    """Rows of ``docs``, with their own columns, whose row key is in ``keys``; ``once`` drops repeats of a row."""
    rows = docs.select(F.struct("*").alias("row"), row_key().alias("key"))
    if once:
        rows = rows.groupBy("key").agg(F.first("row").alias("row"))
    return rows.join(keys.select("key"), "key", "left_semi").select("row.*")
