"""Byte-level BPE: encode with a priority queue of merges, decode by joining vocabulary strings.

Reads the JSON vocabulary files of byte-level BPE tokenizers. The file's text travels with
the tasks, so executors need no access to its path.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from parquetry.llm.tables import utf8_bytes
from parquetry.sources.tables import table

# How byte-level vocabularies cut text into pieces before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_PIECES = 400_000
LONG_TEXT = 1_000_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary strings: itself if printable, else one from 256 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Merge ranks and strings of one byte-level BPE vocabulary."""

    def __init__(self, source: str):
        spec = json.loads(source)
        ids = spec["model"]["vocab"]
        letters = byte_letters()
        added = {x["content"]: x["id"] for x in spec.get("added_tokens", [])}
        self.strings = [b""] * (max([*ids.values(), *added.values()]) + 1)
        for token, i in ids.items():
            self.strings[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        for token, i in added.items():
            self.strings[i] = token.encode()
        self.of_byte = {b: ids[c] for c, b in letters.items() if c in ids}
        pairs = (x if isinstance(x, list) else x.split(" ") for x in spec["model"]["merges"])
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.added = added
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.pieces = regex.compile(PIECES)
        self.cache: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Apply the best-ranked merge, leftmost first, until none is left."""
        symbols = [self.of_byte[b] for b in piece]
        last = len(symbols) - 1
        before, after = list(range(-1, last)), [*range(1, last + 1), -1]
        merges = self.merges
        queue = [(*m, i) for i in range(last) if (m := merges.get((symbols[i], symbols[i + 1])))]
        heapq.heapify(queue)
        while queue:
            _, merged, i = heapq.heappop(queue)
            j = after[i]
            # Stale when either symbol has been merged since: the pair no longer makes this one.
            if symbols[i] < 0 or j < 0 or (now := merges.get((symbols[i], symbols[j]))) is None or now[1] != merged:
                continue
            symbols[i], symbols[j] = merged, -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
                if m := merges.get((merged, symbols[after[j]])):
                    heapq.heappush(queue, (*m, i))
            if before[i] >= 0 and (m := merges.get((symbols[before[i]], merged))):
                heapq.heappush(queue, (*m, before[i]))
        return [x for x in symbols if x >= 0]

    def piece_ids(self, piece: str) -> bytes:
        """The ids of one piece as little-endian 32-bit numbers."""
        found = np.array(self.merge(piece.encode()), dtype="<u4").tobytes()
        if len(piece) <= 40:
            if len(self.cache) >= CACHED_PIECES:
                self.cache.clear()
            self.cache[piece] = found
        return found

    def _plain(self, text: str) -> Iterator[bytes]:
        known, new = self.cache.get, self.piece_ids
        if len(text) <= LONG_TEXT:
            yield b"".join([known(p) or new(p) for p in self.pieces.findall(text)])
            return
        found = self.pieces.finditer(text)
        while part := [known(p) or new(p) for p in map(regex.Match.group, islice(found, 100_000))]:
            yield b"".join(part)

    def encode(self, text: str) -> Iterator[bytes]:
        """The ids of a text, in parts; strings of added tokens become those tokens."""
        if self.split_added is None or not any(x in text for x in self.added):
            yield from self._plain(text)
            return
        for part in self.split_added.split(text):
            if part in self.added:
                yield self.added[part].to_bytes(4, "little")
            elif part:
                yield from self._plain(part)

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 bytes that the ids stand for."""
        strings = self.strings
        return b"".join([strings[i] for i in ids.tolist()])


@lru_cache(maxsize=2)
def vocabulary(source: str) -> Vocabulary:
    """The vocabulary of a file's text, built once per worker."""
    return Vocabulary(source)


def read_vocabulary_file(path: str | None = None) -> str:
    """The text of a vocabulary file; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def _each_text(docs: DataFrame, path: str | None, schema: str, row: Callable[[Vocabulary, str], dict]) -> DataFrame:
    source = docs.sparkSession.sparkContext.broadcast(read_vocabulary_file(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vocabulary(source.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows = [row(own, text or "") for text in part.column(1).to_pylist()]
                columns = {k: pa.array([r[k] for r in rows], type=t) for k, t in types.items()}
                yield pa.RecordBatch.from_arrays([part.column(0), *columns.values()], ["doc_id", *columns])

    kinds = {"long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}
    types = {k: kinds[t] for k, t in (x.split(" ") for x in schema.split(", "))}
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, {schema}")


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every text; a null or empty text has none."""
    return _each_text(docs, path, "ids array<int>", lambda own, text: {"ids": np.frombuffer(b"".join(own.encode(text)), dtype="<i4")})


def decode_documents(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` and the ``text`` that its ``ids`` stand for; null ids give an empty text."""
    source = encoded.sparkSession.sparkContext.broadcast(read_vocabulary_file(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vocabulary(source.value)
        for batch in batches:
            texts = [own.decode(np.array(x or [], dtype="<u4")).decode("utf-8", "replace") for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {dict(encoded.dtypes)['doc_id']}, text string")


def _round_trip(own: Vocabulary, text: str) -> dict:
    ids, decoded, n = hashlib.sha256(), hashlib.sha256(), 0
    rest = b""
    for part in own.encode(text):
        ids.update(part)
        n += len(part) // 4
        rest += own.decode(np.frombuffer(part, dtype="<u4"))
        if len(rest) > 1 << 20:
            whole, rest = utf8_bytes(rest)
            decoded.update(whole)
    decoded.update(rest.decode("utf-8", "replace").encode())
    return {"n_tokens": n, "ids_sha256": ids.hexdigest(), "decoded_sha256": decoded.hexdigest()}


def token_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encode and decode every text; return its number of tokens and digests of ids and decoded text.

    A null text counts as empty, which has no tokens. Repeated rows each give a row.
    """
    return _each_text(docs, path, "n_tokens long, ids_sha256 string, decoded_sha256 string", _round_trip)


def tokenized_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document of the corpus."""
    return token_digests(table(spark, folder, "documents"))
