"""Published Parquet datasets: one folder ``<root>/<year>.parquet/`` per year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_dataset(spark: SparkSession, uri: str) -> DataFrame:
    """Read a Parquet file, a folder of parts or an object-store prefix."""
    return spark.read.parquet(uri)


def for_year(df: DataFrame, year: int | str | None) -> DataFrame:
    """Rows of one year; all rows when ``year`` is None. The filter reaches the Parquet scan."""
    if year is None:
        return df
    return df.where(F.col("year") == F.lit(int(year)))
