"""Keep one record per key, deterministically and without gathering a hot key in one task.

``first_per_key`` filters ``row_number() == 1`` over a window on the key. Spark plans
this with a partial ``WindowGroupLimit`` before the shuffle, so each map task sends at
most one row per key: a key holding a third of all rows costs one row per task, not a
third of the data in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def first_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order_by: Sequence[str | Column],
    keep_null_keys: bool = True,
    null_tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """One row per non-null key: the first in ``order_by`` order; ties broken arbitrarily.

    With ``keep_null_keys`` every row whose key is null stays; otherwise null is one key.
    ``null_tiebreak`` names columns unique per row: null-key rows then form groups of
    their own inside the same window, spread over tasks by those columns. Without it
    null-key rows bypass the window through a second, filtered read of ``df``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    parts = [F.col(k) for k in keys]
    if keep_null_keys and null_tiebreak is None:
        return df.where(any_null).unionByName(_first(df.where(~any_null), parts, order_by))
    if keep_null_keys:
        parts.append(F.when(any_null, F.struct(*[F.col(c) for c in null_tiebreak])))
    return _first(df, parts, order_by)


def _first(df: DataFrame, parts: list[Column], order_by: Sequence[str | Column]) -> DataFrame:
    w = Window.partitionBy(*parts).orderBy(*_cols(order_by))
    rn = "__rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def losers_with_winner(
    df: DataFrame, key: str, order_col: str, winner_col: str = "winner_path", extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Rows with a non-null key that are not the first of their key, with the winner's ``order_col``.

    Winners come from an aggregate (partially computed before the shuffle); rows meet
    them in a join on the key, where adaptive execution splits a skewed key's partition.
    """
    keys = [*extra_keys, key]
    rows = df.where(F.col(key).isNotNull())
    winners = rows.groupBy(*keys).agg(F.min(order_col).alias(winner_col))
    return rows.join(winners, keys).where(F.col(order_col) != F.col(winner_col))
