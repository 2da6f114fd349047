"""Ranked text search over published applications."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parquetry import schema as S
from parquetry.session import stored

WORD = r"[\p{L}\p{Nd}]+"
SEARCHED_FIELDS = ("title", "abstract", "full_description")
# How soon repeats of a word stop to count, and how far long texts are discounted.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words(text: Column) -> Column:
    """Runs of letters and digits, lower-cased; a null text has none."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)), F.lower)


def search(rows: DataFrame, query: str, k: int, key: str = S.KEY, fields: Sequence[str] = SEARCHED_FIELDS) -> DataFrame:
    """The ``k`` keys whose best row scores highest for ``query`` (BM25): rank, key, score.

    Each row is read once and reduced to its length and its counts of the query's words;
    these small rows give the corpus statistics and then the scores. Rows with a null key
    count in the statistics but are not listed. Ties stand in byte order of the key.
    """
    asked = rows.sparkSession.range(1).select(F.array_distinct(words(F.lit(query)))).first()[0]
    if not asked:
        return rows.select(F.lit(0).alias("rank"), F.col(key), F.lit(0.0).alias("score")).limit(0)
    text = F.flatten(F.array(*(words(F.col(f)) for f in fields)))
    split = rows.select(key, F.explode(F.array(text)).alias("words"))
    counts = [F.size(F.filter("words", F.lit(w).__eq__)).alias(f"f{i}") for i, w in enumerate(asked)]
    counted = stored(split.select(key, F.size("words").alias("length"), *counts), "word-counts")
    found = counted.agg(F.count("*").alias("rows"), F.avg("length").alias("length"), *(F.count_if(F.col(f"f{i}") > 0).alias(f"n{i}") for i in range(len(asked)))).first()
    norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(found["length"] or 1.0))
    score = F.lit(0.0)
    for i in range(len(asked)):
        f, n = F.col(f"f{i}"), found[f"n{i}"]
        rarity = F.log(F.lit(1 + (found["rows"] - n + 0.5) / (n + 0.5)))
        score = score + rarity * (SATURATION + 1) * f / (f + norm)
    hits = counted.where(F.col(key).isNotNull() & (sum(F.col(f"f{i}") for i in range(len(asked))) > 0))
    best = hits.groupBy(key).agg(F.max(score).alias("score")).orderBy(F.desc("score"), key).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("score"), key))  # over the k rows that are left
    return best.select(rank.alias("rank"), key, "score")
