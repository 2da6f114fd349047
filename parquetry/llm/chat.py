"""Conversations formatted as one prefix tree, so shared first turns are trained on once.

Every turn becomes a node that all conversations with the same turns up to there share. Nodes
are laid out depth first. Each carries the positions its characters have within their
conversation and the stretches of earlier text they may attend to: its ancestors.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parquetry.llm.tables import running_total, stored

OPEN, CLOSE = "### ", "</turn>\n"
LEARNED = "assistant"  # the role whose text is under the loss mask
_CONTROL = re.compile(r"\\|### |</turn>")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"### ([^\\:]*(?:\\.[^\\:]*)*): ([^\\<]*(?:(?:\\.|<(?!/turn>))[^\\<]*)*)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash before each backslash and each control string."""
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"\1", text)


def format_turn(role: str | None, text: str | None) -> tuple[str, int]:
    """A turn between its marks, and where its text begins."""
    head = OPEN + escape(role or "").replace(":", "\\:") + ": "
    return head + escape(text or "") + CLOSE, len(head)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of formatted turns."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


_TURNS = "rank long, turn_no int, node binary, position long, text string, loss_from int, loss_to int"


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per turn of each conversation, with the digest of all turns up to it."""
    for batch in batches:
        rows = []
        for rank, turns in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            node, position = b"", 0
            for i, turn in enumerate(turns):
                text, begin = format_turn(turn["role"], turn["text"])
                node = hashlib.blake2b(node + text.encode(), digest_size=16).digest()
                end = len(text) - len(CLOSE) if turn["role"] == LEARNED else begin
                rows.append((rank, i, node, position, text, begin, end))
                position += len(text)
        kinds = [pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.int32(), pa.int32()]
        columns = [*zip(*rows, strict=True)] if rows else [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [x.split()[0] for x in _TURNS.split(", ")])


def _joined(stretches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for begin, end in stretches:
        if out and out[-1][1] == begin:
            begin = out.pop()[0]
        out.append((begin, end))
    return out


def _attention(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each node that a conversation brought in, the joined stretches of its ancestors."""
    kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        starts, attends = [], []
        for (path,) in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            before: list[tuple[int, int]] = []
            for step in path:
                if step["own"]:
                    starts.append(step["start"])
                    attends.append([{"begin": a, "end": b} for a, b in before])
                before = _joined([*before, (step["start"], step["end"])])
        yield pa.RecordBatch.from_arrays([pa.array(starts, pa.int64()), pa.array(attends, kind)], ["start", "attends"])


def prefix_tree(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Format ``conv_id, turn, role, text`` rows; return the tree's nodes and each conversation's path.

    Nodes: ``start`` (place in the depth-first layout, in characters), ``text``, ``position``
    (of its first character within a conversation), ``loss_from`` and ``loss_to`` (the part of the
    text to learn), ``attends`` (stretches of the layout it sees besides itself). Paths:
    ``conv_id, turn_no, start``. Null roles and texts count as empty; rows that tie on the turn
    are ordered by role and text; repeated rows are turns of their own.
    """
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    # In this order conversations that share first turns stand together, which makes it depth first.
    turns = turns.withColumn("order", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))).withColumn("one", F.lit(1))
    ranked = stored(running_total(turns, ["order", "conv_id"], "one", "conversations").withColumnRenamed("before", "rank"), "ranked-conversations")
    steps = stored(ranked.select("rank", "turns").mapInArrow(_nodes, _TURNS), "conversation-turns")
    first = steps.groupBy("node").agg(F.min("rank").alias("owner"), F.first("turn_no").alias("turn_no"), F.first("text").alias("text"), *(F.first(c).alias(c) for c in ("position", "loss_from", "loss_to")))
    nodes = running_total(first.withColumn("size", F.length("text")), ["owner", "turn_no"], "size", "tree-nodes").withColumnRenamed("before", "start")
    nodes = stored(nodes, "placed-nodes")
    places = stored(steps.select("rank", "turn_no", "node").join(nodes.select("node", "owner", "start", "size"), "node").drop("node"), "tree-paths")
    path = F.struct("turn_no", "start", (F.col("start") + F.col("size")).alias("end"), (F.col("owner") == F.col("rank")).alias("own"))
    attends = places.groupBy("rank").agg(F.sort_array(F.collect_list(path)).alias("path")).select("path").mapInArrow(_attention, "start long, attends array<struct<begin: long, end: long>>")
    paths = places.join(ranked.select("rank", "conv_id"), "rank").select("conv_id", "turn_no", "start")
    return nodes.join(attends, "start").select("start", "text", "position", "loss_from", "loss_to", "attends"), paths


def read_back(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Put each conversation together again from the tree; count and digest its turns and learned text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for parts in batch.column(1).to_pylist():
                formatted = "".join(p["text"] for p in parts)
                turns = parse_turns(formatted)
                loss = "".join(unescape(p["text"][p["loss_from"] : p["loss_to"]]) for p in parts)
                whole = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(formatted)))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = [*zip(*rows, strict=True)] if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    texts = paths.join(nodes.select("start", "text", "loss_from", "loss_to"), "start")
    whole = texts.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn_no", "text", "loss_from", "loss_to"))).alias("parts"))
    return whole.mapInArrow(run, f"conv_id {dict(paths.dtypes)['conv_id']}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
