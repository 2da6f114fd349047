"""Estimates over large datasets: distinct keys, frequent keys and length quantiles.

Each runs distributed and reduces data before it is shuffled; none sorts the data.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parquetry import schema as S

# Partition summaries run in executors' Python workers; ship their code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def approx_distinct(df: DataFrame, key: str = S.KEY, rsd: float = 0.01) -> DataFrame:
    """One row: a HyperLogLog++ estimate of distinct non-null keys, and the exact row count."""
    return df.agg(
        F.approx_count_distinct(F.col(key), rsd).cast("double").alias("approx_keys"),
        F.count("*").alias("exact_rows"),
    )


def _partition_summary(batches, key: str, k: int):
    """One partition's heavy-hitter summary: at most ``k`` (key, count) rows plus its row total.

    From the exact local counts, every count is lowered by the (k+1)-th largest one and
    only positive results are kept (a mergeable Misra-Gries summary): a key's estimate
    never exceeds its local count and falls short by at most ``n / (k + 1)``.
    """
    import pandas as pd
    import pyarrow as pa

    parts = [b.column(0).to_pandas() for b in batches]
    values = pd.concat(parts, ignore_index=True) if parts else pd.Series([], dtype=object)
    counts = values.value_counts()
    floor = int(counts.iloc[k]) if len(counts) > k else 0
    kept = counts[counts > floor] - floor
    keys = [None, *kept.index.tolist()]
    ests = [int(len(values)), *[int(x) for x in kept.tolist()]]
    yield pa.RecordBatch.from_pydict({key: keys, "est": ests}, schema=pa.schema([(key, pa.string()), ("est", pa.int64())]))


def frequent_keys(df: DataFrame, key: str = S.KEY, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Keys holding at least ``support`` of the rows with a non-null key, with estimated counts.

    Each partition reduces its keys to a summary of at most ``1/error`` counters, so
    what crosses the shuffle is bounded by the number of partitions, not of keys.
    Summed over partitions, an estimate ``n_est`` satisfies ``f - error*N <= n_est <= f``;
    keys with ``n_est >= (support - error) * N`` are reported, which includes every key
    with ``f >= support * N`` and none with ``f < (support - error) * N``.
    """
    k = int(math.ceil(1 / error))
    keyed = df.where(F.col(key).isNotNull()).select(F.col(key).cast("string").alias(key))
    summaries = keyed.mapInArrow(lambda it: _partition_summary(it, key, k), f"`{key}` string, est bigint")
    merged = summaries.groupBy(key).agg(F.sum("est").cast("bigint").alias("n_est")).persist()
    # The row total is the one row with a null key; the merged summaries are small.
    total = merged.where(F.col(key).isNull()).select("n_est").first()
    n = total[0] if total else 0
    return merged.where(F.col(key).isNotNull() & (F.col("n_est") >= F.lit((support - error) * n)))


def length_quantiles(
    df: DataFrame, column: str, qs: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Per quantile q: a length (code points) of a non-null value whose rank is within N/accuracy of q*N."""
    lengths = df.where(F.col(column).isNotNull()).select(F.char_length(column).alias("len"))
    est = lengths.agg(F.percentile_approx("len", list(qs), accuracy).alias("est"))
    return est.select(
        F.posexplode("est").alias("i", "n_chars")
    ).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("n_chars").cast("bigint").alias("n_chars"),
    )
