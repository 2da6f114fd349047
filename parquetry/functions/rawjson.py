"""JSON read with numbers kept as written, for values that Spark's parser would rewrite."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


class Number(str):
    """A number's own text, such as ``1.50`` or ``1e2``."""


def _refused(name: str) -> None:
    raise ValueError(f"not JSON: {name}")


def read(text: str) -> object:
    """The value of a JSON text; the last of repeated members counts. ValueError when it is not JSON."""
    try:
        return json.loads(text, parse_int=Number, parse_float=Number, parse_constant=_refused)
    except RecursionError as e:
        raise ValueError("nested too deeply") from e


def written(value: object) -> str:
    """Compact JSON text of a value from ``read``."""
    if isinstance(value, Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{written(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(written, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def member_text(content: Column, name: str) -> Column:
    """JSON text of a document's member, with numbers as written; null for null content or unreadable text."""

    @F.pandas_udf("string")
    def read_member(contents: pd.Series) -> pd.Series:
        def one(data: bytes | None) -> str | None:
            try:
                return None if data is None else written(read(bytes(data).decode())[name])
            except (ValueError, RecursionError):
                return None

        return contents.map(one)

    return read_member(content)
