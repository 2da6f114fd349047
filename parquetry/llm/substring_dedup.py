"""Removal of long word sequences that stand in more than one place.

Seeds first. Of every window of ``length`` words, the seed is its smallest fingerprint of
``SEED`` words, so equal windows have equal seeds wherever they stand. Neighbouring windows with
one seed form a run; a corpus has about one run for twelve words. Runs are joined on their
seeds. Where all runs of a seed agree in every word, all their windows repeat. Otherwise one
run of each wording is followed to both sides of its seed, window by window, to find how far
it agrees with any other. No step pairs up the places of a passage, so a passage in a third of
all documents costs as much as the same number of different ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parquetry.llm.tables import row_key, stored
from parquetry.llm.words import blocks, documents_of, mix, window_codes, words_of
from parquetry.sources.tables import table

LENGTH = 35
SEED = 12
RUN = 32  # windows in a run at most, the bits of its mask
SEGMENT = 1 << 20


def _smallest_ahead(x: np.ndarray, n: int) -> np.ndarray:
    """For each place, the least of ``n`` values from there on (fewer at the end)."""
    out, have = x.copy(), 1
    while have < n:
        step = min(have, n - have)
        out[:-step] = np.minimum(out[:-step], out[step:])
        have += step
    return out


def _runs(texts: pa.Array, length: int) -> dict[str, np.ndarray]:
    """Runs of windows in a block of texts: document, first window, windows, seed, wording, whether one window stands in it twice."""
    words = words_of(texts)
    doc = documents_of(words)
    seeds, windows = window_codes(words.codes, SEED, length)
    n = len(windows)
    if not n:
        return {k: np.empty(0, dtype=np.uint64) for k in ("doc", "start", "n", "seed", "wording", "loops")}
    seed = _smallest_ahead(seeds, length - SEED + 1)[:n]
    whole = np.flatnonzero(doc[:n] == doc[length - 1 :])
    seed, at, of = seed[whole], whole, doc[:n][whole]
    new = np.ones(len(whole), dtype=bool)
    new[1:] = (seed[1:] != seed[:-1]) | (of[1:] != of[:-1])
    first = np.flatnonzero(new)
    # A long run, as in text that repeats one word, is cut every RUN windows.
    new[(np.arange(len(whole)) - np.repeat(first, np.diff([*first, len(whole)]))) % RUN == 0] = True
    first = np.flatnonzero(new)
    count = np.diff([*first, len(whole)])
    start, end = at[first], at[first] + count - 1
    # The first and the last window of a run cover all its words.
    wording = mix(windows[start] * np.uint64(0x9E3779B97F4A7C15) + windows[end] * np.uint64(0xC2B2AE3D27D4EB4F) + count.astype(np.uint64))
    own = np.repeat(np.arange(len(first)), count)
    marked = windows[at] + own.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(marked)
    loops = np.zeros(len(first), dtype=bool)
    loops[own[order[1:][marked[order[1:]] == marked[order[:-1]]]]] = True
    return {"doc": of[first], "start": start - words.first[of[first]], "n": count, "seed": seed[first], "wording": wording, "loops": loops}


def seed_runs(texts: DataFrame, length: int) -> DataFrame:
    """All runs of all texts: ``key``, ``start``, ``n``, ``seed``, ``wording``, ``loops``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for low, high in blocks(batch.column(1)):
                r = _runs(batch.column(1)[low:high], length)
                columns = [keys[low:high][r["doc"].astype(np.int64)], r["start"].astype(np.int32), r["n"].astype(np.int32), r["seed"].view(np.int64), r["wording"].view(np.int64), r["loops"].astype(bool)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "start", "n", "seed", "wording", "loops"])

    return texts.select("key", "text").mapInArrow(run, "key long, start int, n int, seed long, wording long, loops boolean")


def _lists(column: pa.Array) -> tuple[np.ndarray, pa.StructArray]:
    """For a column of lists: the row of each element, and the elements."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(column)), sizes), column.flatten()


def _windows_of(wanted: DataFrame, length: int) -> DataFrame:
    """Fingerprints of single windows, for the runs listed in ``runs`` beside each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lists = batch.column("text"), batch.column("runs")
            for low, high in blocks(texts):
                words = words_of(texts[low:high])
                (windows,) = window_codes(words.codes, length)
                row, runs = _lists(lists[low:high])
                start, n, wording, copies = (runs.field(i).to_numpy(zero_copy_only=False) for i in range(4))
                each = np.repeat(np.arange(len(row)), n)
                place = np.arange(len(each)) - np.repeat(np.cumsum(n) - n, n)
                code = windows[words.first[row[each]] + start[each] + place]
                columns = [code.view(np.int64), wording[each], place.astype(np.int32), copies[each]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["code", "wording", "place", "copies"])

    return wanted.mapInArrow(run, "code long, wording long, place int, copies long")


def _keep_rest(length: int):
    """Per text, drop the words under its repeated windows and join the others by single spaces."""

    def one(text: str | None, spans: list[tuple[int, int]]) -> tuple[int, int, str]:
        data, rest, seen, kept = (text or "").encode(), [], 0, 0
        cover = None
        if spans:
            places = np.concatenate([start + np.flatnonzero(mask >> np.arange(RUN) & 1) for start, mask in spans])
            edge = np.zeros(int(places.max(initial=0)) + length + 1, dtype=np.int32)
            np.add.at(edge, places, 1)
            np.add.at(edge, places + length, -1)
            cover = np.cumsum(edge) > 0
        at = 0
        while at < len(data):  # pieces that end at a blank, so a long text needs no long list of words
            to = at + SEGMENT
            while to < len(data) and data[to] not in b" \t\n\v\f\r":
                to += 1
            words = data[at:to].split()
            at, n = to, len(words)
            if cover is not None and seen < len(cover):
                keep = ~cover[seen : seen + n]
                words = [*compress(words, keep.tolist()), *words[len(keep) :]]
            if words:
                rest.append(b" ".join(words))
            seen, kept = seen + n, kept + len(words)
        return seen, seen - kept, b" ".join(rest).decode("utf-8", "replace")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                row, spans = _lists(part.column("spans"))
                start, mask = (spans.field(i).to_numpy(zero_copy_only=False) for i in range(2))
                edges = np.searchsorted(row, np.arange(len(part) + 1))
                texts = part.column("text").to_pylist()
                done = [one(t, list(zip(start[a:b], mask[a:b], strict=True))) for t, a, b in zip(texts, edges[:-1], edges[1:], strict=True)]
                n, removed, rest = zip(*done, strict=True)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(rest, pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return run


def repeated_windows(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per text with repeats: its ``key`` and ``spans`` of (first window, mask of repeated windows).

    ``texts`` has ``key``, ``doc_id`` and ``text``. A window repeats when its words also stand
    anywhere else, in the same text or another.
    """
    runs = stored(seed_runs(texts, length), "seed-runs")
    shared = runs.groupBy("seed").agg(F.expr("count(*) > 1 AND min(wording) = max(wording)").alias("alike"), F.expr("count(*) > 1 OR max(loops)").alias("again"))
    joined = stored(runs.join(shared.filter("again").select("seed", "alike"), "seed").drop("seed", "loops"), "shared-runs")
    wordings = joined.filter("NOT alike").groupBy("wording").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "start", "n")).alias("one"))
    wanted = wordings.select("one.*", "wording", "copies").groupBy("key").agg(F.collect_list(F.struct("start", "n", "wording", "copies")).alias("runs"))
    windows = stored(_windows_of(texts.join(wanted, "key").select("doc_id", "text", "runs"), length), "run-windows")
    repeated = windows.groupBy("code").agg(F.sum("copies").alias("places")).filter("places > 1").select("code")
    masks = windows.join(repeated, "code").groupBy("wording").agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("mask"))
    spans = joined.filter("alike").select("key", "start", F.expr("shiftleft(1L, n) - 1").alias("mask")).union(
        joined.filter("NOT alike").join(masks, "wording").select("key", "start", "mask")
    )
    return spans.groupBy("key").agg(F.collect_list(F.struct("start", "mask")).alias("spans"))


def drop_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per row: ``n_words``, ``n_removed``, those that lie in repeated windows, and the ``text`` of the others.

    Every place of a repeated sequence of ``length`` words goes, the first included. Null and
    empty texts have no words; rows repeated as a whole repeat each other's text; an empty
    table gives an empty result.
    """
    texts = docs.select(row_key().alias("key"), "doc_id", "text")
    found = texts.join(repeated_windows(texts, length), "key", "left").select("doc_id", "text", "spans")
    return found.mapInArrow(_keep_rest(length), f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, n_removed long, text string")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove word sequences of 35 words or more that repeat anywhere in the corpus; a digest of what is left."""
    rest = drop_repeated_passages(table(spark, folder, "documents"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
