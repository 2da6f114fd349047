"""Profiles of any dataset: shape, column counts, value counts and the duplicate audit.

Results stay distributed; only small, bounded results (a handful of rows) are
ever limited or ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def long_form(row: DataFrame, items: Sequence[tuple[str, dict[str, Column]]], name: str = "column") -> DataFrame:
    """Turn a one-row aggregate into one row per item.

    ``items`` pairs an item name with its metric expressions over ``row``'s columns.
    """
    structs = [F.struct(F.lit(item).alias(name), *[e.alias(m) for m, e in metrics.items()]) for item, metrics in items]
    return row.select(F.inline(F.array(*structs)))


def shape(df: DataFrame) -> DataFrame:
    """One row: n_rows (every row) and n_columns."""
    return df.agg(F.count("*").alias("n_rows")).select("n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: ordinal, name, Spark type and non-null count, from one pass."""
    aggs = [F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)]
    row = df.agg(*aggs)
    items = [
        (
            c,
            {
                "ordinal": F.lit(i + 1).cast("int"),
                "dtype": F.lit(df.schema[c].dataType.simpleString()),
                "non_null": F.col(f"c{i}"),
            },
        )
        for i, c in enumerate(df.columns)
    ]
    return long_form(row, items).select("ordinal", "column", "dtype", "non_null")


def column_profile_by(df: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """Per value of ``by`` and column: non-null count and rows of that group."""
    aggs = [F.count("*").alias("n_rows")] + [F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(columns)]
    per = df.groupBy(by).agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"c{i}").alias("non_null")) for i, c in enumerate(columns)]
    return per.select(by, "n_rows", F.inline(F.array(*structs))).select(by, "column", "non_null", "n_rows")


def value_counts(df: DataFrame, column: str, name: str = "n") -> DataFrame:
    """Rows per distinct non-null value of ``column``."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias(name))


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-null key values held by two or more rows, with their row counts."""
    return value_counts(df, key).where(F.col("n") > 1)


def duplicate_summary(df: DataFrame, key: str) -> DataFrame:
    """One row: number of repeated keys and the rows they cover (0 and 0 when none)."""
    return duplicate_keys(df, key).agg(
        F.count("*").alias("duplicate_keys"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("duplicate_rows")
    )


def first_duplicate_keys(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` smallest repeated keys in ascending order, with rank and count."""
    top = duplicate_keys(df, key).orderBy(key).limit(n)
    w = Window.orderBy(key)
    # At most n rows reach this window.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, "n")


def duplicate_samples(df: DataFrame, key: str, n_keys: int = 5, n_rows: int = 2) -> DataFrame:
    """Up to ``n_rows`` whole rows for each of the ``n_keys`` smallest repeated keys, from all partitions."""
    keys = duplicate_keys(df, key).orderBy(key).limit(n_keys).select(key)
    # The key list holds at most n_keys rows, so broadcasting it is bounded.
    hits = df.join(F.broadcast(keys), key, "left_semi")
    w = Window.partitionBy(key).orderBy(key)
    return hits.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n_rows).drop("__rn")


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows: any ``n`` rows, or the first in ``order_by`` order when given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def _is_string(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, T.StringType)


def blank_value_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: nulls, empty values (``""`` or empty list), white-space-only strings, and rows."""
    aggs = [F.count("*").alias("n_rows")]
    for i, c in enumerate(columns):
        col = F.col(c)
        aggs.append(F.count_if(col.isNull()).alias(f"null{i}"))
        if _is_string(df, c):
            aggs.append(F.count_if(col == "").alias(f"empty{i}"))
            aggs.append(F.count_if((col != "") & col.rlike(r"(?U)^\s+$")).alias(f"blank{i}"))
        else:
            aggs.append(F.count_if(F.size(col) == 0).alias(f"empty{i}"))
            aggs.append(F.lit(0).cast("bigint").alias(f"blank{i}"))
    row = df.agg(*aggs)
    items = [
        (c, {"n_null": F.col(f"null{i}"), "n_empty": F.col(f"empty{i}"), "n_blank": F.col(f"blank{i}"), "n_rows": F.col("n_rows")})
        for i, c in enumerate(columns)
    ]
    return long_form(row, items)


def text_length_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per text column: present values, and maximum and mean length in code points."""
    aggs = []
    for i, c in enumerate(columns):
        n = F.char_length(F.col(c))
        aggs += [F.count(F.col(c)).alias(f"n{i}"), F.max(n).cast("bigint").alias(f"max{i}"), F.avg(n).alias(f"avg{i}")]
    row = df.agg(*aggs)
    items = [(c, {"n_present": F.col(f"n{i}"), "max_chars": F.col(f"max{i}"), "avg_chars": F.col(f"avg{i}")}) for i, c in enumerate(columns)]
    return long_form(row, items)


def valid_yyyymmdd(col: Column) -> Column:
    """True for exactly 8 ASCII digits forming a real calendar date."""
    parsed = F.try_to_date(col, "yyyyMMdd")
    return col.rlike(r"^[0-9]{8}$") & parsed.isNotNull() & (F.date_format(parsed, "yyyyMMdd") == col)


def date_format_check(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per text date column: valid ``YYYYMMDD`` dates, empty, null and other values."""
    aggs = []
    for i, c in enumerate(columns):
        col = F.col(c)
        valid = F.coalesce(valid_yyyymmdd(col), F.lit(False))
        aggs += [
            F.count_if(valid).alias(f"v{i}"),
            F.count_if(col == "").alias(f"e{i}"),
            F.count_if(col.isNull()).alias(f"n{i}"),
            F.count_if(col.isNotNull() & (col != "") & ~valid).alias(f"x{i}"),
        ]
    row = df.agg(*aggs)
    items = [
        (c, {"n_valid": F.col(f"v{i}"), "n_empty": F.col(f"e{i}"), "n_null": F.col(f"n{i}"), "n_invalid": F.col(f"x{i}")})
        for i, c in enumerate(columns)
    ]
    return long_form(row, items)


def exact_duplicate_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Distinct rows that occur two or more times, with their number of occurrences.

    Rows are first fingerprinted with two built-in hashes (96 bits); only fingerprints
    cross the shuffle to find those seen twice. The rows carrying such a fingerprint
    are then grouped by all their columns, which keeps the answer exact whatever the
    fingerprints collide on. Adaptive execution broadcasts the repeated fingerprints
    when they measure small and shuffles them otherwise.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    fp = df.select("*", F.xxhash64(*cols).alias("__h1"), F.hash(*cols).alias("__h2"))
    repeated = fp.groupBy("__h1", "__h2").count().where(F.col("count") > 1).select("__h1", "__h2")
    candidates = fp.join(repeated, ["__h1", "__h2"], "left_semi").select(*cols)
    return candidates.groupBy(*cols).agg(F.count("*").alias(count_name)).where(F.col(count_name) > 1)


def dataset_files(df: DataFrame) -> DataFrame:
    """Per Parquet part read by ``df``: file name, size in bytes and rows.

    Read from the scan's ``_metadata`` column; a part without rows does not appear.
    """
    return df.select("_metadata.file_name", "_metadata.file_size").groupBy("file_name", "file_size").agg(
        F.count("*").alias("n_rows")
    )


def dataset_file_inventory(df: DataFrame, n: int = 5) -> DataFrame:
    """One row: number of parts with rows, their bytes, and the ``n`` smallest part names."""
    files = dataset_files(df)
    first = files.orderBy("file_name").limit(n).select(F.lit(2).alias("kind"), "file_name", F.lit(0).cast("bigint").alias("file_size"))
    tagged = files.select(F.lit(1).alias("kind"), F.lit(None).cast("string").alias("file_name"), "file_size").unionByName(first)
    return tagged.agg(
        F.count_if(F.col("kind") == 1).alias("n_parts"),
        F.coalesce(F.sum(F.when(F.col("kind") == 1, F.col("file_size"))), F.lit(0)).cast("bigint").alias("part_bytes"),
        F.array_sort(F.collect_list(F.when(F.col("kind") == 2, F.col("file_name")))).alias("first_parts"),
    )
