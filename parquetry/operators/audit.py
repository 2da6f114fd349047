"""Audits of a conversion: the funnel of statuses, duplicates, conflicts and copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parquetry import schema as S

FUNNEL_COLUMNS = (
    "scanned", "malformed", "filtered", "mistyped", "kept", "filtered_out", "null_keys", "duplicates", "written",
)


def funnel(
    classified: DataFrame, by: Sequence[str] = (), key: str = S.KEY, written_statuses: Sequence[str] = (S.KEPT,)
) -> DataFrame:
    """Counts of a conversion, overall or per group of ``by``.

    scanned = kept + filtered_out and kept = written + duplicates, where a duplicate is
    a written record with a non-null key that is not the first of its key. Records of
    ``written_statuses`` are written (kept ones, and mistyped ones when a conversion
    casts instead of rejecting); ``written`` counts those that survive deduplication.
    """
    st = F.col("status")
    written = st.isin(list(written_statuses))
    k = F.col(key)
    per = classified.groupBy(*by).agg(
        F.count("*").alias("scanned"),
        F.count_if(st == S.MALFORMED).alias("malformed"),
        F.count_if(st == S.FILTERED).alias("filtered"),
        F.count_if(st == S.MISTYPED).alias("mistyped"),
        F.count_if(st == S.KEPT).alias("kept"),
        F.count_if((st == S.KEPT) & k.isNull()).alias("null_keys"),
        F.count_if(written).alias("_eligible"),
        F.count_if(written & k.isNotNull()).alias("_keyed"),
        F.count_distinct(F.when(written, k)).alias("_keys"),
    )
    dup = F.col("_keyed") - F.col("_keys")
    return per.select(
        *by,
        "scanned", "malformed", "filtered", "mistyped", "kept",
        (F.col("malformed") + F.col("filtered") + F.col("mistyped")).alias("filtered_out"),
        "null_keys",
        dup.alias("duplicates"),
        (F.col("_eligible") - dup).alias("written"),
    )


def identical_file_copies(scanned: DataFrame) -> DataFrame:
    """Groups of two or more non-empty files with identical bytes.

    Files are grouped by length and SHA-256 digest, so content bytes never cross the shuffle.
    """
    digests = scanned.where(F.col("length") > 0).select(
        "path", "length", F.sha2(F.col("content"), 256).alias("digest")
    )
    groups = digests.groupBy("digest", "length").agg(
        F.count("*").alias("n_files"),
        F.min("path").alias("first_path"),
        F.array_sort(F.collect_list("path")).alias("paths"),
    )
    return groups.where(F.col("n_files") >= 2).select("first_path", "n_files", "paths", "length")


def record_digest(columns=S.RECORD_FIELDS):
    """SHA-256 of a record's canonical JSON: equal records, nulls and list order included, share it.

    Comparing digests instead of records keeps the text columns out of shuffles.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(n) for n in columns])), 256)


def conflicting_versions(records: DataFrame, key: str = S.KEY) -> DataFrame:
    """Keys held by two or more kept records: records, distinct record versions and year folders.

    Versions are told apart by record digests, so only keys, digests and years are shuffled.
    """
    keyed = records.where(F.col(key).isNotNull()).select(key, "year", record_digest().alias("digest"))
    per = keyed.groupBy(key).agg(
        F.count("*").alias("n_records"),
        F.count_distinct("digest").alias("n_versions"),
        F.count_distinct("year").alias("n_years"),
    )
    return per.where(F.col("n_records") >= 2).select(key, "n_records", "n_versions", "n_years")


def decision_conflicts(kept: DataFrame, key: str = S.KEY) -> DataFrame:
    """Keys kept both as accepted and as rejected, with the decision that deduplication keeps."""
    per = kept.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count_if(F.col("decision") == "ACCEPTED").alias("n_accepted"),
        F.count_if(F.col("decision") == "REJECTED").alias("n_rejected"),
        F.min_by("decision", "path").alias("kept_decision"),
    )
    return per.where((F.col("n_accepted") > 0) & (F.col("n_rejected") > 0))


def keys_across_years(kept: DataFrame, key: str = S.KEY) -> DataFrame:
    """Keys kept under two or more year folders: the folders in order and all their records."""
    per = kept.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.array_sort(F.collect_set("year")).alias("years"), F.count("*").alias("n_records")
    )
    return per.where(F.size("years") >= 2)


def version_changes(before: DataFrame, after: DataFrame, key: str = S.KEY) -> DataFrame:
    """Per non-null key in either set of rows: added, removed, same (equal multisets of records) or changed.

    Rows are counted per key and record digest on each side and the counts joined, so
    only keys, digests and counts are shuffled and no key's rows are gathered.
    """
    def counted(df: DataFrame, name: str) -> DataFrame:
        d = df.where(F.col(key).isNotNull()).select(key, record_digest().alias("digest"))
        return d.groupBy(key, "digest").agg(F.count("*").alias(name))

    pairs = counted(before, "cb").join(counted(after, "ca"), [key, "digest"], "full_outer")
    cb, ca = F.coalesce(F.col("cb"), F.lit(0)), F.coalesce(F.col("ca"), F.lit(0))
    per = pairs.groupBy(key).agg(
        F.sum(cb).cast("bigint").alias("n_before"),
        F.sum(ca).cast("bigint").alias("n_after"),
        F.bool_and(cb == ca).alias("equal"),
    )
    change = (
        F.when(F.col("n_before") == 0, F.lit("added"))
        .when(F.col("n_after") == 0, F.lit("removed"))
        .when(F.col("equal"), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return per.select(key, change.alias("change"), "n_before", "n_after")


def column_changes(before: DataFrame, after: DataFrame, key: str = S.KEY, columns=(*S.RECORD_FIELDS, "year")) -> DataFrame:
    """For non-null keys on both sides whose rows differ: the columns whose values differ.

    A column differs for a key when the multiset of its values over the key's rows
    differs between the two sides. Values are compared by digests, one per (row,
    column), so no text crosses the shuffle; at most ``len(columns)`` names are
    gathered per key.
    """
    def cells(df: DataFrame, name: str) -> DataFrame:
        pairs = F.array(
            *[F.struct(F.lit(c).alias("column"), F.sha2(F.to_json(F.struct(F.col(c).alias("v"))), 256).alias("digest")) for c in columns]
        )
        d = df.where(F.col(key).isNotNull()).select(key, F.inline(pairs))
        return d.groupBy(key, "column", "digest").agg(F.count("*").alias(name))

    joined = cells(before, "cb").join(cells(after, "ca"), [key, "column", "digest"], "full_outer")
    cb, ca = F.coalesce(F.col("cb"), F.lit(0)), F.coalesce(F.col("ca"), F.lit(0))
    per_column = joined.groupBy(key, "column").agg(
        F.bool_and(cb == ca).alias("equal"), F.sum(cb).alias("n_before"), F.sum(ca).alias("n_after")
    )
    per_key = per_column.groupBy(key).agg(
        F.array_sort(F.collect_list(F.when(~F.col("equal"), F.col("column")))).alias("changed_columns"),
        F.max("n_before").cast("bigint").alias("n_before"),
        F.max("n_after").cast("bigint").alias("n_after"),
    )
    return per_key.where((F.size("changed_columns") > 0) & (F.col("n_before") > 0) & (F.col("n_after") > 0))
