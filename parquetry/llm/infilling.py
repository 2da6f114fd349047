"""Fill-in-the-middle examples: a text cut at two places, its middle moved to the end.

Cuts are given by rank ("after 1,204 of 5,810 units"), so any unit boundary may be asked for.
Boundaries are kept as a learned index: straight segments predict the byte place of a rank to
within a fixed error, and one stored byte a boundary corrects the prediction exactly. A text of
any length thus needs about a byte a unit, and a cut takes one prediction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parquetry.llm.words import BLOCK_BYTES, blocks
from parquetry.sources.tables import table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ERROR = 127  # bytes a segment may miss by: what one signed byte corrects
SEGMENT = 2048  # boundaries in a segment at most, a power of two

_LETTER = np.zeros(256, dtype=bool)
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1] = True


class RankIndex:
    """Ascending places by rank, as straight segments with exact corrections."""

    def __init__(self) -> None:
        self.size = 0
        self._parts: list[tuple[np.ndarray, ...]] = []
        self._segments: tuple[np.ndarray, ...] | None = None

    def add(self, places: np.ndarray) -> None:
        """Append places, none before those already held."""
        if not len(places):
            return
        padded = np.pad(places, (0, -len(places) % SEGMENT), mode="edge")
        miss = np.zeros(len(padded), dtype=np.int8)
        first, base, slope = [], [], []
        size, open_ = SEGMENT, np.arange(0, len(padded), SEGMENT)
        while len(open_):  # halve the segments that miss by too much; one of two boundaries never does
            own = padded[open_[:, None] + np.arange(size)]
            rise = (own[:, -1] - own[:, 0]) / max(size - 1, 1)
            off = own - self._predicted(own[:, :1], rise[:, None], np.arange(size))
            good = np.abs(off).max(axis=1) <= ERROR
            miss[(open_[good][:, None] + np.arange(size)).ravel()] = off[good].ravel()
            first.append(open_[good])
            base.append(own[good, 0])
            slope.append(rise[good])
            size //= 2
            open_ = (open_[~good][:, None] + np.array([0, size])).ravel()
        start = np.concatenate(first)
        order = np.argsort(start)
        order = order[start[order] < len(places)]
        self._parts.append((start[order] + self.size, np.concatenate(base)[order], np.concatenate(slope)[order], miss[: len(places)]))
        self.size += len(places)
        self._segments = None

    @staticmethod
    def _predicted(base: np.ndarray, slope: np.ndarray, step: np.ndarray) -> np.ndarray:
        return base + np.floor(slope * step).astype(np.int64)

    def places(self, ranks: np.ndarray) -> np.ndarray:
        """The exact place of each rank."""
        if self._segments is None:
            self._segments = tuple(map(np.concatenate, zip(*self._parts, strict=True)))
        start, base, slope, miss = self._segments
        own = np.searchsorted(start, ranks, side="right") - 1
        return self._predicted(base[own], slope[own], ranks - start[own]) + miss[ranks]


def unit_index(data: np.ndarray, offsets: np.ndarray) -> tuple[RankIndex, np.ndarray]:
    """An index of where units start in texts laid end to end, and the rank of each text's first unit.

    A unit is a run of the letters A-Z and a-z, or any other character.
    """
    index, ranks = RankIndex(), np.zeros(len(offsets), dtype=np.int64)
    for low in range(0, len(data), BLOCK_BYTES):
        own = data[max(low - 1, 0) : low + BLOCK_BYTES]
        letter = _LETTER[own]
        starts = (own & 0xC0) != 0x80
        starts[1:] &= ~(letter[1:] & letter[:-1])
        starts = starts[low - max(low - 1, 0) :]
        edges = offsets[(offsets >= low) & (offsets < low + len(starts))]
        starts[edges - low] = True
        places = np.flatnonzero(starts) + low
        ranks += np.searchsorted(places, offsets)
        index.add(places)
    index.add(np.array([len(data)], dtype=np.int64))
    return index, ranks


def _draws(doc_id: str = "doc_id") -> list[Column]:
    """Four numbers that depend on the id alone."""
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long").alias(f"draw{k}") for k in range(4)]


def _arranged(texts: pa.Array, draws: list[np.ndarray]) -> list[pa.Array]:
    """Per text: units, form, characters before and between the cuts, and the text in its new order."""
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32 if texts.type == pa.string() else np.int64)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    index, ranks = unit_index(data, offsets)
    n = np.diff(ranks)
    one, other = draws[0] % (n + 1), draws[1] % (n + 1)
    cuts = [index.places(ranks[:-1] + k).tolist() for k in (np.minimum(one, other), np.maximum(one, other))]
    rows = []
    for low, first, second, high, plain, swapped in zip(offsets[:-1].tolist(), *cuts, offsets[1:].tolist(), draws[2] % 100 >= 90, draws[3] % 100 < 20, strict=True):
        text = data[low:high].tobytes()
        if plain or not text or any(mark.encode() in text for mark in (PREFIX, SUFFIX, MIDDLE)):
            rows.append(("plain", None, None, text.decode("utf-8", "replace")))
            continue
        prefix, middle, suffix = (x.decode("utf-8", "replace") for x in (text[: first - low], text[first - low : second - low], text[second - low :]))
        whole = f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}" if swapped else f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
        rows.append(("spm" if swapped else "psm", len(prefix), len(middle), whole))
    form, before, between, output = zip(*rows, strict=True)
    return [pa.array(n), pa.array(form), pa.array(before, pa.int64()), pa.array(between, pa.int64()), pa.array(output, pa.string())]


def fill_in_middle(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and the ``output``.

    The id alone decides where a text is cut and which form it takes: prefix, suffix, middle
    (``psm``), suffix, prefix, middle (``spm``), or the text as it is (``plain``, a tenth). Empty and
    null texts, and those that hold one of the marks, are plain; plain rows have null lengths. Rows
    that repeat an id are cut alike; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).fill_null("")
            for low, high in blocks(texts):
                draws = [batch.column(2 + k)[low:high].to_numpy() for k in range(4)]
                columns = [batch.column(0)[low:high], *_arranged(texts[low:high], draws)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text", *_draws()).mapInArrow(run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The text that an output was made from."""
    psm = f"concat(substring(split_part({output}, '{SUFFIX}', 1), {len(PREFIX) + 1}), split_part({output}, '{MIDDLE}', 2), split_part(split_part({output}, '{SUFFIX}', 2), '{MIDDLE}', 1))"
    spm = f"concat(split_part(split_part({output}, '{PREFIX}', 2), '{MIDDLE}', 1), split_part({output}, '{MIDDLE}', 2), substring(split_part({output}, '{PREFIX}', 1), {len(SUFFIX) + 1}))"
    return F.expr(f"CASE {form} WHEN 'psm' THEN {psm} WHEN 'spm' THEN {spm} ELSE {output} END")


def infilling_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange every document of the corpus and put it back: where it was cut, and digests of both texts."""
    formed = fill_in_middle(table(spark, folder, "documents"))
    return formed.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text(), 256).alias("restored_sha256"),
    )
