"""SentencePiece BPE: exact encoding by backtracking, decoding by joining pieces.

Merging character by character gives each text one sequence of pieces, and a sequence is that
one exactly when each piece and the next come out again when their characters are merged
anew. So a text is cut from left to right into the longest pieces that suit the piece before;
where none does, the last piece is taken back and the place marked, never to be tried again.
"""

from __future__ import annotations

import codecs
import hashlib
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from parquetry.sources.tables import table

BLANK = "▁"  # stands for a space inside pieces
# Finest first: ways to cut a text at places where no piece lies across.
CUTS = [rf"{BLANK}*\p{{L}}+|{BLANK}*[^\p{{L}}{BLANK}]+|{BLANK}+", rf"{BLANK}*[^{BLANK}]+|{BLANK}+", r"(?s:.+)"]
CACHED_UNITS = 400_000
PART = 100_000
NEVER = float("-inf")

NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6  # kinds of pieces in a model file

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceTable(NamedTuple):
    """What encoding needs of a model file, small enough to send to every task."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    blank_first: bool
    begin: int
    end: int


def read_piece_model(path: str | None = None) -> PieceTable:
    """The pieces of a model file; by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.

    Only BPE models that take text as it is are read: no normalisation, no pieces set by the user.
    """
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model.ParseFromString(f.read())
    how, trained = model.normalizer_spec, model.trainer_spec
    kinds = tuple(p.type for p in model.pieces)
    if how.precompiled_charsmap or how.remove_extra_whitespaces or not how.escape_whitespaces or trained.treat_whitespace_as_suffix:
        raise ValueError("the model changes texts before it encodes them")
    if trained.model_type != trained.BPE or not set(kinds) <= {NORMAL, UNKNOWN, CONTROL, BYTE}:
        raise ValueError("not a BPE model of plain pieces")
    return PieceTable(tuple(p.piece for p in model.pieces), tuple(p.score for p in model.pieces), kinds, how.add_dummy_prefix, trained.bos_id, trained.eos_id)


class PieceModel:
    """Encoder and decoder of one piece table."""

    def __init__(self, source: PieceTable):
        self.source = source
        rows = list(zip(source.pieces, source.scores, source.kinds, strict=True))
        self.ids = {p: i for i, (p, _, kind) in enumerate(rows) if kind == NORMAL}
        self.scores = {p: score for p, score, kind in rows if kind == NORMAL}
        self.of_byte = {int(p[3:5], 16): i for i, (p, _, kind) in enumerate(rows) if kind == BYTE}
        self.controls = {i for i, (_, _, kind) in enumerate(rows) if kind == CONTROL}
        self.strings = [self._string(p, kind) for p, _, kind in rows]
        self.letters = frozenset(p for p in self.ids if len(p) == 1)
        self.longest = max(map(len, self.ids), default=1)
        self.units = next(cut for cut in map(regex.compile, CUTS) if all(cut.match(p).end() == len(p) for p in self.ids))
        self.ahead = ahocorasick.Automaton()
        self.sizes = [len(p) for p in source.pieces]
        self.shorter = [-1] * len(rows)  # the longest piece that each piece begins with
        for piece, i in self.ids.items():
            self.ahead.add_word(piece, i)
            self.shorter[i] = next((self.ids[piece[:k]] for k in range(len(piece) - 1, 0, -1) if piece[:k] in self.ids), -1)
        self.ahead.make_automaton()
        self.fits = lru_cache(maxsize=1_000_000)(self._fits)
        self.cache: dict[str, bytes] = {}

    @staticmethod
    def _string(piece: str, kind: int) -> bytes:
        if kind == BYTE:
            return bytes([int(piece[3:5], 16)])
        return {CONTROL: "", UNKNOWN: " ⁇ "}.get(kind, piece.replace(BLANK, " ")).encode()

    def _fits(self, piece: int, following: int) -> bool:
        """Whether merging the characters of both anew, best score and leftmost first, never joins across their border."""
        one, other = self.source.pieces[piece], self.source.pieces[following]
        parts, border, score = [*one, *other], len(one) - 1, self.scores.get
        pairs = [score(a + b, NEVER) for a, b in zip(parts, parts[1:], strict=False)]
        while (best := max(pairs)) > NEVER:
            i = pairs.index(best)
            if i == border:
                return False
            border -= i < border
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = score(parts[i - 1] + parts[i], NEVER)
            if i < len(pairs):
                pairs[i] = score(parts[i] + parts[i + 1], NEVER)
        return len(parts) == 2

    def _search(self, text: str) -> array:
        """The pieces of a run of known characters, as ids."""
        size, shorter, fits, longest = self.sizes, self.shorter, self.fits, self.ahead.iter_long
        failed = bytearray(len(text) // 8 + 1)
        chosen = array("I")
        at, last = 0, -1
        piece = next(longest(text[: self.longest]))[1] if text else -1
        while at < len(text):
            while piece >= 0:
                end = at + size[piece]
                if not failed[end >> 3] >> (end & 7) & 1 and (last < 0 or fits(last, piece)):
                    break
                piece = shorter[piece]
            else:  # nothing suits here: take back the last piece and try shorter ones in its place
                failed[at >> 3] |= 1 << (at & 7)
                taken = chosen.pop()
                at, piece, last = at - size[taken], shorter[taken], chosen[-1] if chosen else -1
                continue
            chosen.append(piece)
            at, last = end, piece
            if at < len(text):
                piece = next(longest(text[at : at + self.longest]))[1]
        return chosen

    def _unit(self, unit: str) -> bytes:
        """The ids of one unit as little-endian 32-bit numbers; characters without a piece become bytes."""
        if self.letters.issuperset(unit):
            ids = self._search(unit)
        else:
            ids, at = array("I"), 0
            while at < len(unit):
                to = at
                while to < len(unit) and unit[to] in self.letters:
                    to += 1
                ids.extend(self._search(unit[at:to]))
                if to < len(unit):
                    ids.extend(self.of_byte[b] for b in unit[to].encode())
                at = to + 1
        found = ids.tobytes()
        if len(unit) <= 40:
            if len(self.cache) >= CACHED_UNITS:
                self.cache.clear()
            self.cache[unit] = found
        return found

    def encode(self, text: str) -> Iterator[bytes]:
        """The ids of a text between begin and end, in parts of bounded size."""
        yield self.source.begin.to_bytes(4, "little")
        if text:
            text = (BLANK if self.source.blank_first else "") + text.replace(" ", BLANK)
            known, new = self.cache.get, self._unit
            if len(text) <= PART:
                yield b"".join([known(u) or new(u) for u in self.units.findall(text)])
            else:
                units = self.units.finditer(text)
                while part := [known(u) or new(u) for u in map(regex.Match.group, islice(units, PART))]:
                    yield b"".join(part)
        yield self.source.end.to_bytes(4, "little")

    def decode(self, parts: Iterator[bytes]) -> Iterator[bytes]:
        """The UTF-8 text of ids in parts that end between characters; bytes that are no text become U+FFFD one by one."""
        first = self.source.blank_first
        for part in parts:
            ids = np.frombuffer(part, dtype="<u4").tolist()
            for run in [ids] if self.controls.isdisjoint(ids) else self._between_controls(ids):
                text = b"".join([self.strings[i] for i in run])
                if first and text:
                    first = False
                    if self.source.pieces[run[0]].startswith(BLANK):
                        text = text[1:]
                yield text.decode("utf-8", "each_byte").encode()

    def _between_controls(self, ids: list[int]) -> Iterator[list[int]]:
        run: list[int] = []
        for i in ids:
            if i in self.controls:
                yield run
                run = []
            else:
                run.append(i)
        yield run


@lru_cache(maxsize=2)
def piece_model(source: PieceTable) -> PieceModel:
    """The model of a piece table, built once per worker."""
    return PieceModel(source)


def _each_row(rows: DataFrame, path: str | None, column: str, schema: str, names: list[str], make: Callable[[PieceModel, list], list[pa.Array]]) -> DataFrame:
    source = rows.sparkSession.sparkContext.broadcast(read_piece_model(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = piece_model(source.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays([part.column(0), *make(own, part.column(1).to_pylist())], ["doc_id", *names])

    return rows.select("doc_id", column).mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, {schema}")


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` and the ``ids`` of every text, with begin and end; a null or empty text has only those two."""

    def make(own: PieceModel, texts: list[str | None]) -> list[pa.Array]:
        return [pa.array([np.frombuffer(b"".join(own.encode(t or "")), dtype="<i4") for t in texts], pa.list_(pa.int32()))]

    return _each_row(docs, path, "text", "ids array<int>", ["ids"], make)


def decode_documents(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` and the ``text`` that its ``ids`` stand for; null ids give an empty text."""

    def make(own: PieceModel, rows: list[list[int] | None]) -> list[pa.Array]:
        return [pa.array([b"".join(own.decode(iter([np.array(ids or [], dtype="<u4").tobytes()]))).decode() for ids in rows], pa.string())]

    return _each_row(encoded, path, "ids", "text string", ["text"], make)


def token_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encode and decode every text; return its number of ids and digests of ids and decoded text.

    A null text counts as empty, which has the begin and the end id. Repeated rows each give a
    row; an empty table gives an empty result.
    """

    def one(own: PieceModel, text: str) -> tuple[int, str, str]:
        ids, decoded, n = hashlib.sha256(), hashlib.sha256(), 0

        def counted() -> Iterator[bytes]:
            nonlocal n
            for part in own.encode(text):
                ids.update(part)
                n += len(part) // 4
                yield part

        for part in own.decode(counted()):
            decoded.update(part)
        return n, ids.hexdigest(), decoded.hexdigest()

    def make(own: PieceModel, texts: list[str | None]) -> list[pa.Array]:
        n, ids, decoded = zip(*(one(own, t or "") for t in texts), strict=True)
        return [pa.array(n, pa.int64()), pa.array(ids), pa.array(decoded)]

    return _each_row(docs, path, "text", "n_tokens long, ids_sha256 string, decoded_sha256 string", ["n_tokens", "ids_sha256", "decoded_sha256"], make)


def corpus_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece counts and digests of every document of the corpus."""
    return token_digests(table(spark, folder, "documents"))
