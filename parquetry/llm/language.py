"""Language of texts by the nearest of several centroids per language.

Texts become normalised TF-IDF vectors of three-byte sequences. Each language is clustered, since
prose, tables and shouted text of one language lie apart, and a text takes the language of
the centroid with the largest cosine. One too far from every centroid is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parquetry.llm.words import IS_LETTER, blocks, words_of
from parquetry.sources.tables import table

DIMENSIONS = 4096
SAMPLE = 600  # texts per language that centroids are fitted on
CLUSTERS = 4
ROWS = 512  # texts counted at once
_FOLD = np.where(IS_LETTER, np.arange(256), 32).astype(np.uint32)
_FOLD[ord("A") : ord("Z") + 1] += 32


def _few_texts(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Blocks that are also bounded in texts, since each text takes a row of ``DIMENSIONS`` counts."""
    for low, high in blocks(texts):
        for at in range(low, high, ROWS):
            yield at, min(at + ROWS, high)


def _counts(texts: pa.Array) -> np.ndarray:
    """How often each three-byte sequence, hashed to ``DIMENSIONS`` places, stands in each text."""
    whole = words_of(texts, inner=np.zeros(256, dtype=bool))  # only the bytes are wanted
    lengths = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    doc = np.repeat(np.arange(len(texts)), lengths)
    x = _FOLD[whole.data]
    code = (x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(2654435761) >> np.uint32(20)
    use = (doc[:-2] == doc[2:]) & ((x[:-2] != 32) | (x[1:-1] != 32)) & ((x[1:-1] != 32) | (x[2:] != 32))
    return np.bincount(doc[:-2][use] * DIMENSIONS + code[use], minlength=len(texts) * DIMENSIONS).reshape(len(texts), DIMENSIONS)


def _vectors(texts: pa.Array, weight: np.ndarray) -> np.ndarray:
    v = np.log1p(_counts(texts).astype(np.float32)) * weight
    return v / np.maximum(np.sqrt((v * v).sum(1, keepdims=True)), 1e-9)


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """Weight of each dimension: the log of how rare it is, over all given texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(DIMENSIONS + 1, dtype=np.int64)
        for batch in batches:
            for low, high in _few_texts(batch.column(0)):
                total[:-1] += (_counts(batch.column(0)[low:high]) > 0).sum(0)
                total[-1] += high - low
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(DIMENSIONS + 1)), pa.array(total)], ["place", "count"])

    total = np.zeros(DIMENSIONS + 1)
    for row in texts.select("text").mapInArrow(run, "place long, count long").groupBy("place").agg(F.sum("count").alias("count")).collect():
        total[row["place"]] = row["count"]
    return np.log((1 + total[-1]) / (1 + total[:-1])).astype(np.float32) + 1


def _centroids(weight: np.ndarray):
    def fit(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("doc_id", kind="stable")
        texts = pa.array(own["text"], pa.string())
        v = np.concatenate([_vectors(texts[a:b], weight) for a, b in _few_texts(texts)])
        centres = v[:: max(1, len(v) // CLUSTERS)][:CLUSTERS]
        for _ in range(12):
            near = (v @ centres.T).argmax(1)
            centres = np.stack([v[near == k].sum(0) if (near == k).any() else c for k, c in enumerate(centres)])
            centres = centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
        near = v @ centres.T
        reach = [float(np.quantile(near[near.argmax(1) == k, k], 0.005)) if (near.argmax(1) == k).any() else 1.0 for k in range(len(centres))]
        return pd.DataFrame({"lang": own["lang"].iloc[0], "centre": [c.tolist() for c in centres], "reach": reach})

    return fit


def identify_languages(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Per row ``lang_pred``, its cosine ``score``, and ``near``: whether it lies as close as nearly all learned texts.

    Learns from rows where ``learn_from`` holds and ``lang`` is known: term weights from all of
    them, centroids from at most 600 texts a language. ``und`` stands for null texts, texts
    without a letter, and all texts when there is nothing to learn from.
    """
    learned = docs.filter(learn_from).filter("lang IS NOT NULL AND text IS NOT NULL")
    weight = document_frequencies(learned)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = learned.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).filter(f"n <= {SAMPLE}").select("doc_id", "lang").distinct()
    fitted = learned.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"]).groupBy("lang").applyInPandas(_centroids(weight), "lang string, centre array<float>, reach double")
    rows = sorted(fitted.collect(), key=lambda r: (r["lang"], r["centre"]))  # a few for each language
    sent = docs.sparkSession.sparkContext.broadcast((weight, [r["lang"] for r in rows], np.array([r["centre"] for r in rows], dtype=np.float32), np.array([r["reach"] for r in rows])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, names, centres, reach = sent.value
        for batch in batches:
            for low, high in _few_texts(batch.column(1)):
                texts = batch.column(1)[low:high]
                spoken = pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
                best, score, near = np.zeros(len(texts), dtype=int), np.zeros(len(texts)), np.zeros(len(texts), dtype=bool)
                if names:
                    cosine = _vectors(texts, weight) @ centres.T
                    best = cosine.argmax(1)
                    score = np.clip(cosine[np.arange(len(texts)), best], 0, 1).astype(float) * spoken
                    near = spoken & (score >= reach[best])
                lang = [names[k] if names and s else "und" for k, s in zip(best, spoken, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[low:high], pa.array(lang, pa.string()), pa.array(score), pa.array(near)], ["doc_id", "lang_pred", "score", "near"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double, near boolean")


def accepted_language() -> Column:
    """The predicted language, or ``und`` where the text lies too far from every centroid."""
    return F.when(F.col("near"), F.col("lang_pred")).otherwise("und")


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document of the corpus; a fifth of the ids is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    found = identify_languages(table(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "near")
