"""Every version of each application, in order, with the period it was valid and what changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parquetry import schema as S
from parquetry.operators.profile import valid_yyyymmdd
from parquetry.session import stored


def _value_digest(name: str) -> Column:
    """A number for a column's value; nulls, empty values and the order of lists all tell."""
    return F.xxhash64(F.to_json(F.struct(F.col(name).alias("v")), {"ignoreNullFields": "false"}))


def version_chains(records: DataFrame, key: str = S.KEY) -> DataFrame:
    """One row per differing record of each non-null key: version, path, valid_from, valid_to, changed and the record.

    Equal records are one version, at their smallest path. Versions stand by date of
    publication, undated ones first, then by path; each is valid until the next one's date.
    Only keys, dates, paths and digests are ordered. They are dealt into ranges, so a key that
    holds a large share of all records is spread over many tasks; what a range needs of its
    neighbours is one row per key.
    """
    records = stored(records.where(F.col(key).isNotNull()).select("path", *S.RECORD_FIELDS), "kept-records")
    date = F.when(valid_yyyymmdd(F.col("date_published")), F.try_to_date("date_published", "yyyyMMdd"))
    digests = records.select(key, "path", date.alias("valid_from"), F.array(*map(_value_digest, S.RECORD_FIELDS)).alias("values"))
    versions = digests.groupBy(key, "valid_from", "values").agg(F.min("path").alias("path"))
    order = ["valid_from", "path"]
    ranged = stored(versions.repartitionByRange(key, *order).withColumn("range", F.spark_partition_id()), "version-ranges")

    place = F.struct(*order)
    edges = ranged.groupBy(key, "range").agg(
        F.count("*").alias("n"), F.max_by("values", place).alias("last"), F.min_by("valid_from", place).alias("first_from")
    )
    ranges = Window.partitionBy(key).orderBy("range")
    edges = edges.select(
        key, "range", "n",
        F.coalesce(F.sum("n").over(ranges.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.lag("last").over(ranges).alias("values_before"), F.lead("first_from").over(ranges).alias("from_after"),
    )
    within = Window.partitionBy(key, "range").orderBy(*order)
    joined = ranged.join(edges, [key, "range"]).select(
        "path", "valid_from", "values",
        (F.col("before") + F.row_number().over(within)).cast("int").alias("version"),
        F.coalesce(F.lag("values").over(within), F.col("values_before")).alias("earlier"),
        F.when(F.row_number().over(within) == F.col("n"), F.col("from_after")).otherwise(F.lead("valid_from").over(within)).alias("valid_to"),
    )
    names = F.array(*map(F.lit, S.RECORD_FIELDS))
    changed = F.filter(names, lambda name, i: F.get("values", i) != F.get("earlier", i))
    placed = joined.select("path", "version", "valid_from", "valid_to", F.when(F.col("earlier").isNull(), F.array().cast("array<string>")).otherwise(changed).alias("changed"))
    return placed.join(records, "path").select("version", "path", "valid_from", "valid_to", "changed", *S.RECORD_FIELDS)
