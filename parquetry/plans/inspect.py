"""Inspection of a dataset: a one-row summary plus the preview, column profile,
decision counts, first repeated ids and sample rows, all as DataFrames."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parquetry import schema as S
from parquetry.operators import profile as Pf
from parquetry.sources.datasets import for_year
from parquetry.sources.tables import table

PUBLISHED = "published_applications"
LOG = logging.getLogger("parquetry")


@dataclass
class Inspection:
    """What an inspection reports; parts that need an absent column are None and noted."""

    summary: DataFrame
    preview: DataFrame
    column_profile: DataFrame
    decision_counts: DataFrame | None
    first_duplicate_keys: DataFrame | None
    duplicate_samples: DataFrame | None
    notes: list[str] = field(default_factory=list)


def summary(df: DataFrame, key: str = S.KEY) -> DataFrame:
    """One row: rows, columns, decision mix, and repeated ids with the rows they cover.

    Row-level counts and per-id counts are tagged and combined in one aggregate.
    """
    has_key = key in df.columns
    has_decision = "decision" in df.columns
    dec = F.col("decision") if has_decision else F.lit(None).cast("string")
    rows = df.select(F.lit(1).alias("kind"), dec.alias("decision"), F.lit(None).cast("bigint").alias("n"))
    if has_key:
        dups = Pf.duplicate_keys(df, key).select(F.lit(2).alias("kind"), F.lit(None).cast("string").alias("decision"), "n")
        rows = rows.unionByName(dups)
    k1, k2 = F.col("kind") == 1, F.col("kind") == 2
    d = F.col("decision")
    out = rows.agg(
        F.count_if(k1).alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.count_if(k1 & (d == "ACCEPTED")).alias("accepted"),
        F.count_if(k1 & (d == "REJECTED")).alias("rejected"),
        F.count_if(k1 & d.isNotNull() & ~d.isin("ACCEPTED", "REJECTED")).alias("other_decisions"),
        F.count_if(k1 & d.isNull()).alias("null_decisions"),
        F.count_if(k2).alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(k2, F.col("n"))), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    )
    if not has_key:
        out = out.withColumn("duplicate_keys", F.lit(None).cast("bigint")).withColumn(
            "duplicate_rows", F.lit(None).cast("bigint")
        )
    return out


def inspect(df: DataFrame, key: str = S.KEY) -> Inspection:
    """Everything the inspector reports about ``df``, with notes for absent columns."""
    notes = []
    has_key = key in df.columns
    if "decision" not in df.columns:
        notes.append("'decision' column not found")
    if not has_key:
        notes.append(f"{key!r} column not found; no duplicate audit")
    for n in notes:
        LOG.warning(n)
    return Inspection(
        summary=summary(df, key),
        preview=Pf.preview(df),
        column_profile=Pf.column_profile(df),
        decision_counts=Pf.value_counts(df, "decision") if "decision" in df.columns else None,
        first_duplicate_keys=Pf.first_duplicate_keys(df, key) if has_key else None,
        duplicate_samples=Pf.duplicate_samples(df, key) if has_key else None,
        notes=notes,
    )


def inspect_path(spark: SparkSession, uri: str, id_column: str = S.KEY) -> Inspection:
    """Inspect the Parquet dataset at ``uri`` (a file, a folder of parts or an object-store prefix)."""
    from parquetry.sources.datasets import read_dataset

    return inspect(read_dataset(spark, uri), id_column)


@dataclass
class DatasetCheck:
    """A read-back check of a dataset: its files, column profile, preview and shape."""

    files: DataFrame
    column_profile: DataFrame
    preview: DataFrame
    shape: DataFrame


def check_dataset(spark: SparkSession, uri: str) -> DatasetCheck:
    """Check that the dataset at ``uri`` reads back: parts, column layout, rows."""
    from parquetry.sources.datasets import read_dataset

    df = read_dataset(spark, uri)
    return DatasetCheck(Pf.dataset_file_inventory(df), Pf.column_profile(df), Pf.preview(df), Pf.shape(df))


def inspect_dataset(spark: SparkSession, tables_dir: str, year=None, id_column: str = S.KEY) -> DataFrame:
    """The one-row inspection summary of the published dataset."""
    return inspect(for_year(table(spark, tables_dir, PUBLISHED), year), id_column).summary


# Reference SQL (DuckDB) for ``inspect_dataset`` over ``published_applications``.
INSPECT_DATASET_SQL = """
SELECT count(*)::BIGINT AS n_rows, 25::INTEGER AS n_columns,
       count(*) FILTER (WHERE decision = 'ACCEPTED')::BIGINT AS accepted,
       count(*) FILTER (WHERE decision = 'REJECTED')::BIGINT AS rejected,
       count(*) FILTER (WHERE decision IS NOT NULL AND decision NOT IN ('ACCEPTED', 'REJECTED'))::BIGINT AS other_decisions,
       count(*) FILTER (WHERE decision IS NULL)::BIGINT AS null_decisions,
       (SELECT count(*) FROM (SELECT 1 FROM published_applications WHERE application_number IS NOT NULL
                              GROUP BY application_number HAVING count(*) > 1))::BIGINT AS duplicate_keys,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM published_applications WHERE application_number IS NOT NULL
                              GROUP BY application_number HAVING count(*) > 1))::BIGINT AS duplicate_rows
FROM published_applications
"""
