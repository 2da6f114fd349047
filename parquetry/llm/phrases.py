"""Collocations: phrases of two and three words that stand together more often than their parts explain.

Counts are kept as sorted streams. Phrases of three words are merged with phrases of two once in
the order of their first two words, which gives the count left of a cut and how often a phrase
is extended to the right, and once in the order of their last two, for the other side. No phrase
is counted whose parts are too rare for it, so the streams stay short.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parquetry.llm.tables import stored
from parquetry.llm.words import BLOCK_BYTES, Words, blocks, documents_of, mix, words_of
from parquetry.sources.tables import table

LEAST = 10
MOST = 2000
SCALE = 1_000_000
MARK_BITS = 27  # bits in the filter of parts that are frequent enough; too few only let more phrases through

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?", 10, 11, 12, 13]] = True
_INNER = ~_BREAKS
_INNER[[9, 32]] = False


class Marks:
    """A set of numbers that may hold others too, of fixed size."""

    def __init__(self, words: np.ndarray):
        self.words = words

    @staticmethod
    def place(*codes: np.ndarray) -> np.ndarray:
        total = np.zeros(len(codes[0]), dtype=np.uint64)
        for k, code in enumerate(codes):
            total = mix(total + code.view(np.uint64) + np.uint64(k))
        return (total >> np.uint64(64 - MARK_BITS)).astype(np.int64)

    def holds(self, *codes: np.ndarray) -> np.ndarray:
        at = self.place(*codes)
        return (self.words[at >> 6] >> (at & 63) & 1).astype(bool)


def _marks(frequent: DataFrame, columns: list[str]) -> Marks:
    """A filter of all rows of ``frequent``: at most 2 to the ``MARK_BITS`` bits reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(Marks.place(*(c.to_numpy() for c in batch.columns)))], ["at"])

    places = frequent.select(*columns).mapInArrow(run, "at long")
    words = places.groupBy(F.expr("shiftright(at, 6)").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 AS int))")).alias("bits")).toArrow()
    found = np.zeros(1 << (MARK_BITS - 6), dtype=np.int64)
    found[words["word"].to_numpy()] = words["bits"].to_numpy()
    return Marks(found)


def _words(texts: pa.Array, langs: pa.Array, seed: int) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of a block, the number of each word's language, and codes that tell (language, word) apart."""
    words = words_of(texts, lower=True, inner=_INNER, seed=seed)
    kinds = pc.dictionary_encode(langs)
    own = np.array([int.from_bytes(str(x).encode(), "little") % (2**61 - 1) for x in kinds.dictionary.to_pylist()], dtype=np.uint64)
    lang = kinds.indices.to_numpy()[documents_of(words)]
    return words, lang, mix(words.codes ^ mix(own + np.uint64(seed))[lang]) if len(lang) else words.codes


def _spelled(words: Words) -> pa.Array:
    """The words of a block as strings, A-Z lower-cased."""
    kept = words.data[_INNER[words.data]]
    kept = np.where((kept >= 65) & (kept <= 90), kept + 32, kept).astype(np.uint8)
    offsets = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    return pa.LargeStringArray.from_buffers(len(words.starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(kept)).cast(pa.string())


def _vocabulary(texts: DataFrame, seed: int) -> DataFrame:
    """``lang``, ``word``, its ``code`` and how often it occurs (``n``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in blocks(batch.column("text"), 2 * BLOCK_BYTES):
                langs = batch.column("lang")[low:high]
                words, lang, code = _words(batch.column("text")[low:high], langs, seed)
                spelled = _spelled(words).dictionary_encode()
                both = lang.astype(np.int64) * len(spelled.dictionary) + spelled.indices.to_numpy()
                _, first, n = np.unique(both, return_index=True, return_counts=True)
                names = pc.dictionary_encode(langs).dictionary.take(pa.array(lang[first]))
                yield pa.RecordBatch.from_arrays([names, spelled.dictionary.take(spelled.indices.take(pa.array(first))), pa.array(code[first].view(np.int64)), pa.array(n)], ["lang", "word", "code", "n"])

    return texts.mapInArrow(run, "lang string, word string, code long, n long").groupBy("lang", "word", "code").agg(F.sum("n").alias("n"))


def vocabulary(texts: DataFrame) -> tuple[DataFrame, int]:
    """All words with codes that no two share, and the seed that gives such codes."""
    for seed in count():
        found = stored(_vocabulary(texts, seed), "phrase-words")
        if found.groupBy("code").count().filter("count > 1").isEmpty():
            return found, seed
    raise AssertionError


def _phrases(texts: DataFrame, length: int, parts: Marks, seed: int, least: int) -> DataFrame:
    """Phrases of ``length`` words (``w1``, ``w2``, ...) with ``a``, at least ``least`` occurrences.

    ``parts`` holds the frequent phrases one word shorter; both parts of a frequent phrase are among them.
    """
    sent = texts.sparkSession.sparkContext.broadcast(parts.words)
    names = [f"w{k + 1}" for k in range(length)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = Marks(sent.value)
        for batch in batches:
            for low, high in blocks(batch.column("text")):
                words, _, code = _words(batch.column("text")[low:high], batch.column("lang")[low:high], seed)
                breaks = np.concatenate([[0], np.cumsum(_BREAKS[words.data])])
                piece = breaks[words.starts] + documents_of(words)  # grows with every break and every text
                n = max(len(code) - length + 1, 0)
                code = code.view(np.int64)
                shorter = parts.holds(*(code[k : n + 1 + k] for k in range(length - 1))) if n else np.zeros(1, dtype=bool)
                at = np.flatnonzero((piece[:n] == piece[length - 1 :]) & shorter[:-1] & shorter[1:]) if n else np.zeros(0, dtype=np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(code[at + k]) for k in range(length)], names)

    found = texts.mapInArrow(run, ", ".join(f"{w} long" for w in names)).groupBy(*names).agg(F.count(F.lit(1)).alias("a"))
    return stored(found.filter(F.col("a") >= least), f"phrases-of-{length}")


def _score(whole: str, left: str, right: str) -> Column:
    """How much more often the whole stands together than its parts would by chance; exact up to 10**15 occurrences."""
    wide = "CAST({} AS DECIMAL(15, 0))"
    a, left, right = (wide.format(x) for x in (whole, left, right))
    return F.expr(f"CAST({SCALE} AS DECIMAL(7, 0)) * ({a} * {a}) DIV ({left} * {right})")


def collocations(docs: DataFrame, least: int = LEAST, most: int = MOST) -> DataFrame:
    """Per language its best phrases: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A-Z count as lower case, and phrases do not cross ``. , ; : ! ?`` or line ends. A phrase with
    ``a >= least`` occurrences is cut where its parts, with ``l`` and ``r`` occurrences, explain it
    best: where ``a * a / (l * r)``, in millionths, is lowest, the first such cut. It goes when a longer
    phrase accounts for half of its occurrences or more. Ties stand by ``a``, then by spelling. ``n`` is
    the number of words of the language. Null texts are empty, a null language is ``und``, repeated
    rows count as often as they stand; an empty table gives an empty result.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words, seed = vocabulary(texts)
    single = words.filter(F.col("n") >= least)
    pairs = _phrases(texts, 2, _marks(single, ["code"]), seed, least)
    triples = _phrases(texts, 3, _marks(pairs, ["w1", "w2"]), seed, least)

    def known(k: int, name: str) -> DataFrame:
        return single.select(F.col("code").alias(f"w{k}"), F.col("n").alias(name)).hint("merge")

    # Pairs with the counts of their words, and how often their commonest extension stands.
    longer = triples.groupBy("w1", "w2").agg(F.max("a").alias("right_extended"))
    before = triples.groupBy(F.col("w2").alias("w1"), F.col("w3").alias("w2")).agg(F.max("a").alias("left_extended"))
    two = (
        pairs.join(longer.hint("merge"), ["w1", "w2"], "left").join(before.hint("merge"), ["w1", "w2"], "left")
        .filter("2 * greatest(coalesce(right_extended, 0), coalesce(left_extended, 0)) < a")
        .join(known(1, "l"), "w1").join(known(2, "r"), "w2")
        .select("w1", "w2", F.lit(None).cast("long").alias("w3"), "a", "l", "r", _score("a", "l", "r").alias("score"))
    )
    # Triples in prefix order meet the pair before their last word, in suffix order the pair after their first.
    cut = (
        triples.join(pairs.withColumnRenamed("a", "l2").hint("merge"), ["w1", "w2"])
        .join(pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("r1")).hint("merge"), ["w2", "w3"])
        .join(known(1, "l1"), "w1").join(known(3, "r2"), "w3")
        .withColumns({"score1": _score("a", "l1", "r1"), "score2": _score("a", "l2", "r2")})
    )
    first = F.col("score1") <= F.col("score2")
    three = cut.select("w1", "w2", "w3", "a", F.when(first, F.col("l1")).otherwise(F.col("l2")).alias("l"), F.when(first, F.col("r1")).otherwise(F.col("r2")).alias("r"), F.least("score1", "score2").alias("score"))

    def spelling(k: int) -> DataFrame:
        return single.select(F.col("code").alias(f"w{k}"), F.col("word").alias(f"word{k}"), *(["lang"] if k == 1 else [])).hint("merge")

    spelled = two.union(three).join(spelling(1), "w1").join(spelling(2), "w2").join(spelling(3), "w3", "left")
    phrases = spelled.select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a", "l", "r", "score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = phrases.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= most)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of every language of the corpus."""
    return collocations(table(spark, folder, "documents"))
