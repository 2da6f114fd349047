"""Connected groups of keys that share identifying values, found by label propagation.

Keys and values form a bipartite graph. Each round, every value takes the smallest
label among its keys, then every key takes the smallest label among its values, and
then every key takes its label's own label (pointer jumping, which halves the length
of label chains each round), until no label changes; a key's final label is the
smallest key of its group. Each round is a few aggregates and joins; lineage is cut
by checkpointing every round.

Every join here is a merge join: both sides grow with the input, and the size Spark
expects of them, taken from compressed files, is far too small, so it would broadcast
whole tables of links through the driver in each round.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parquetry import schema as S
from parquetry.session import checkpoint_dir


def key_value_pairs(
    df: DataFrame, key: str, value_columns: Sequence[str], ignore: Sequence[str] = ("", "None")
) -> DataFrame:
    """Distinct (key, column, value) links for non-null keys and values outside ``ignore``."""
    parts = []
    for c in value_columns:
        v = F.col(c)
        parts.append(
            df.where(F.col(key).isNotNull() & v.isNotNull() & ~v.isin(list(ignore))).select(
                key, F.lit(c).alias("kind"), v.alias("value")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


LOG = logging.getLogger("parquetry")


def connected_groups(keys: DataFrame, pairs: DataFrame, key: str = S.KEY) -> DataFrame:
    """Per key: group_key (smallest key in its connected group) and group_size."""
    spark = keys.sparkSession
    checkpoint_dir(spark)
    labels = keys.select(key).distinct().withColumn("label", F.col(key)).checkpoint()
    pairs = pairs.select(key, "kind", "value").checkpoint()
    rounds = 0
    while True:
        rounds += 1
        vmin = pairs.join(labels.hint("merge"), key).groupBy("kind", "value").agg(F.min("label").alias("vlabel"))
        cand = pairs.join(vmin.hint("merge"), ["kind", "value"]).groupBy(key).agg(F.min("vlabel").alias("cand"))
        hooked = labels.join(cand.hint("merge"), key, "left").select(
            key, F.col("label").alias("old"), F.least(F.col("label"), F.coalesce(F.col("cand"), F.col("label"))).alias("label")
        )
        parents = hooked.select(F.col(key).alias("label"), F.col("label").alias("grand"))
        nxt = (
            hooked.join(parents.hint("merge"), "label", "left")
            .select(key, "old", F.least(F.col("label"), F.coalesce(F.col("grand"), F.col("label"))).alias("label"))
            .checkpoint()
        )
        changed = nxt.where(F.col("label") != F.col("old")).count()
        labels = nxt.drop("old")
        if changed == 0:
            break
    LOG.info("connected groups settled after %d rounds", rounds)
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    return labels.join(sizes.hint("merge"), "label").select(key, F.col("label").alias("group_key"), "group_size")
