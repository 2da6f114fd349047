"""Repair of rejected documents whose faults are harmless."""

from __future__ import annotations

import codecs
import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parquetry import schema as S
from parquetry.functions import rawjson
from parquetry.operators.documents import classify, conform
from parquetry.session import stored

LOG = logging.getLogger("parquetry")

codecs.register_error("one_mark_a_byte", lambda e: ("�" * (e.end - e.start), e.end))


def _as_text(value: object) -> object:
    """A number or boolean as its text; other values as they are."""
    if isinstance(value, rawjson.Number):
        return str(value)
    return rawjson.written(value) if isinstance(value, bool) else value


def _typed(name: str, value: object) -> tuple[object, str | None]:
    """A member's value in its declared type where a harmless change gives it, and the name of that change."""
    if name in S.STRING_LIST_FIELDS and isinstance(value, str) and not isinstance(value, rawjson.Number):
        return [value], "list"
    if isinstance(value, list) and name in S.STRING_LIST_FIELDS:
        fixed = [_as_text(x) for x in value]
    elif isinstance(value, list) and name == S.INVENTOR_LIST_FIELD:
        fixed = [{k: _as_text(v) if k in S.INVENTOR_FIELDS else v for k, v in x.items()} if isinstance(x, dict) else x for x in value]
    elif name in S.STRING_FIELDS and name != "decision":
        fixed = _as_text(value)
    else:
        return value, None
    return fixed, "scalar" if rawjson.written(fixed) != rawjson.written(value) else None


def repaired(content: bytes) -> tuple[bytes, list[str]]:
    """A document's bytes after all harmless repairs, and the names of those that changed it."""
    repairs = set()
    if content.startswith(codecs.BOM_UTF8):
        content, repairs = content[3:], {"bom"}
    try:
        text = content.decode()
    except UnicodeDecodeError:
        text = content.decode("utf-8", "one_mark_a_byte")
        repairs.add("bytes")
    try:
        value = rawjson.read(text)
        if isinstance(value, dict):
            typed = {k: _typed(k, value[k]) for k in S.RECORD_FIELDS if k in value}
            changes = {change for _, change in typed.values() if change}
            if changes:
                repairs |= changes
                text = rawjson.written({k: v for k, (v, _) in typed.items()})
    except (ValueError, RecursionError):
        pass  # not JSON for another reason: the document stays rejected
    return text.encode("utf-8", "backslashreplace"), sorted(repairs)


def repair(rejected: DataFrame) -> DataFrame:
    """``path``, the repaired ``content`` and ``repairs`` of each file; content is null where nothing was repaired."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):  # one document at a time: some are very long
                content, repairs = repaired(batch.column(1)[i].as_py() or b"")
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, 1), pa.array([content if repairs else None], pa.binary()), pa.array([repairs], pa.list_(pa.string()))], ["path", "content", "repairs"])

    return rejected.select("path", "content").mapInArrow(run, "path string, content binary, repairs array<string>")


def recovered(classified: DataFrame) -> DataFrame:
    """Records of malformed and mistyped files that pass every check once repaired: path, repairs and the record.

    Repairs are ``bom`` (a leading byte-order mark goes), ``bytes`` (bytes that are no UTF-8 become
    U+FFFD), ``scalar`` (a number or boolean becomes its text, never in ``decision``) and ``list`` (a
    single label becomes a list). Only rejected files reach Python.
    """
    tried = stored(repair(classified.where(F.col("status").isin(S.MALFORMED, S.MISTYPED))), "repaired-documents")
    records = stored(conform(classify(tried.where(F.size("repairs") > 0)), keep=("path", "repairs")), "recovered-records")
    LOG.info("%d rejected files recovered, %d stay rejected", kept := records.count(), tried.count() - kept)
    return records
