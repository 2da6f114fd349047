"""Toxicity scores of texts whose disguised words are first restored.

Writers hide words by look-alike signs, by spaces or signs between letters, and by repeating
letters. Such a word is taken as the noisy output of a channel: each sign may stand for
several letters, for none or for a word edge, and the Viterbi algorithm picks the letters and
edges that a character model of the whole corpus finds most likely. A classifier then scores the restored text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parquetry.llm.textmodel import class_shares, fit_text_model
from parquetry.llm.words import blocks
from parquetry.sources.tables import table

# Letters that a sign or digit may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou",
}
SIGNS = re.escape("".join(LOOKALIKES))
GAPS = " ._*/,-"
LONE = re.escape("0123456789@$!|+")  # signs that may stand for a letter set apart
SPACED = re.compile(rf"(?<!\w)[a-z{LONE}](?:[{GAPS}]{{1,3}}[a-z{LONE}]){{2,}}(?![\w{SIGNS}])")
# A word with signs before, among or after its letters; single letters set apart; a letter three times in a row;
# three double letters in a word. Whether a sign is a letter or punctuation is left to the decoder.
# Each run of letters or signs is tried from its start only, so long runs take linear time.
DISGUISED = re.compile(
    rf"{SPACED.pattern}"
    rf"|(?<![\w{SIGNS}])(?:[a-z]+[{SIGNS}]|[{SIGNS}]+[a-z])[a-z{SIGNS}]*"
    r"|(?<!\w)(?=[a-z]+(?!\w))(?:[a-z]*([a-z])\1\1|(?:[a-z]*?([a-z])\2){3})[a-z]*"
)
# The same, more loosely, for the fast search of whole columns.
_DOUBLE = "(" + "|".join(c * 2 for c in "abcdefghijklmnopqrstuvwxyz") + ")"
SUSPECT = (
    rf"(?i)[a-z][{SIGNS}]|[{SIGNS}][a-z]|(^|\W)[a-z{LONE}]([{GAPS}]{{1,3}}[a-z{LONE}]){{2}}|{_DOUBLE}[a-z]*{_DOUBLE}[a-z]*{_DOUBLE}|"
    + "|".join(c * 3 for c in "abcdefghijklmnopqrstuvwxyz")
)
PARTED = re.compile(rf"[ ._/,-]{{1,3}}(?=[a-z{LONE}])")
DOUBLE, DRAWN = re.compile(r"([a-z])\1"), re.compile(r"(.)\1*")
MARKS = {"!": 3.5, "*": 2.0, "|": 4.0, "+": 4.0}  # what it costs to take a sign for punctuation; others 9
EDGE = 1.0  # what a word edge costs between letters set apart evenly
LETTERS = 28  # word edge, a to z, any other letter
_KIND = np.zeros(256, dtype=np.int64)
_KIND[128:] = 27
for _i in range(26):
    _KIND[[ord("a") + _i, ord("A") + _i]] = _i + 1


def letter_runs(docs: DataFrame) -> np.ndarray:
    """How often each four letters follow one another, over every text of the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LETTERS**4, dtype=np.int64)
        for batch in batches:
            for low, high in blocks(batch.column(0)):
                text = "\n".join(x or "" for x in batch.column(0)[low:high].to_pylist())
                kind = _KIND[np.frombuffer(f"  {text} ".encode(), dtype=np.uint8)]
                total += np.bincount(((kind[:-3] * LETTERS + kind[1:-2]) * LETTERS + kind[2:-1]) * LETTERS + kind[3:], minlength=LETTERS**4)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["run", "count"])

    counts = np.zeros(LETTERS**4)
    for row in docs.select("text").mapInArrow(run, "run long, count long").groupBy("run").agg(F.sum("count").alias("count")).collect():
        counts[row["run"]] = row["count"]  # at most 28 ** 4 rows
    return counts.reshape((LETTERS,) * 4)


class Restorer:
    """Viterbi decoding of disguised words under a model of the letters that follow one another."""

    def __init__(self, counts: np.ndarray):
        single = counts.sum(tuple(range(counts.ndim - 1))) + 1
        share = single / single.sum()
        for known in range(1, counts.ndim):  # each longer context leans on the shorter one where it is rare
            seen = counts.sum(tuple(range(counts.ndim - 1 - known)))
            share = (seen + 5 * share) / (seen.sum(-1, keepdims=True) + 5)
        self.cost, self.contexts = (-np.log(share)).ravel().tolist(), LETTERS ** (counts.ndim - 1)
        self.word = lru_cache(maxsize=50_000)(self._word)

    def _word(self, noisy: str) -> str:
        # State: the last letters, 0 for a word edge. Value: cost so far, letters and blanks so far as a linked list.
        cost_of, contexts = self.cost, self.contexts
        states: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        gaps = [len(x) for x in PARTED.findall(noisy)] if SPACED.fullmatch(noisy) else []
        doubled = 2 * len(DOUBLE.findall(noisy)) > len(DRAWN.findall(noisy))
        i = 0
        while i < len(noisy):
            sign, after = noisy[i], {}

            def reach(state: int, cost: float, path: tuple | None, after: dict = after) -> None:
                if state not in after or cost < after[state][0]:
                    after[state] = (cost, path)

            if gaps and i and (gap := PARTED.match(noisy, i)):  # nothing, or a word edge, which a wider gap makes certain
                wide = len(gap[0]) > min(gaps)
                for state, (cost, path) in states.items():
                    if not wide or not state % LETTERS:
                        reach(state, cost, path)
                    if state % LETTERS:
                        reach(state * LETTERS % contexts, cost + cost_of[state * LETTERS] + (0.0 if wide else EDGE), (" ", path))
                states, i = after, gap.end()
                continue
            plain = "a" <= sign <= "z"
            drawn = 1.0 if doubled or sign * 3 in noisy[max(i - 2, 0) : i + 3] else 7.0  # words may well have a double letter
            letters = [(ord(sign) - 96, 0.0)] if plain else [(ord(x) - 96, 1.0) for x in LOOKALIKES.get(sign, "")]
            mark = drawn if drawn < 7 else MARKS.get(sign, 9.0) + (0 if i else 2)
            for state, (cost, path) in states.items():
                last = state % LETTERS
                for letter, price in letters:
                    reach((state * LETTERS + letter) % contexts, cost + price + cost_of[state * LETTERS + letter], (chr(letter + 96), path))
                    if letter == last:  # the letter is only drawn out
                        reach(state, cost + drawn, path)
                if sign in GAPS:  # the sign only parts letters
                    reach(state, cost + (2.0 if sign == "*" else 0.0), path)
                if not plain and last:  # the sign is punctuation
                    reach(state * LETTERS % contexts, cost + mark + cost_of[state * LETTERS], (" ", path))
                elif not plain:
                    reach(state, cost + mark, path)
            states, i = after, i + 1
        _, path = min(((cost + (cost_of[state * LETTERS] if state % LETTERS else 0.0), path) for state, (cost, path) in states.items()), key=lambda x: x[0])
        found = []
        while path:
            found.append(path[0])
            path = path[1]
        return "".join(reversed(found)).strip()

    def text(self, text: str) -> str:
        """The text with its disguised words restored; others stay as they are."""
        return DISGUISED.sub(lambda m: (self.word if len(m[0]) <= 200 else self._word)(m[0]), text.lower())  # only short words are kept for reuse


def restored(texts: pa.Array, restorer: Restorer) -> pa.Array:
    """A block of texts with disguised words restored."""
    suspect = np.flatnonzero(pc.match_substring_regex(texts, SUSPECT).fill_null(False).to_numpy(zero_copy_only=False))
    if not len(suspect):
        return texts
    rows = texts.to_pylist()
    for i in suspect:
        rows[i] = restorer.text(rows[i])
    return pa.array(rows, pa.string())


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, learned from ``labels`` (``doc_id``, ``toxic``).

    Labels are used only where ``learn_from`` holds for the document, at most 20,000 of them;
    the character model reads every text. Empty and null texts get the score of a text
    without any telling word; without any labels all scores are 0. Repeated rows score alike.
    """
    texts = docs.select("doc_id", "text")
    model = fit_text_model(labels.filter(learn_from).select("doc_id", F.col("toxic").cast("string").alias("label")), texts)
    counts = letter_runs(texts)
    sent = docs.sparkSession.sparkContext.broadcast((model, counts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, counts = sent.value
        restorer = Restorer(counts)
        for batch in batches:
            for low, high in blocks(batch.column(1)):
                score = np.zeros(high - low)
                if model and "1" in model.classes:
                    score = class_shares(model, restored(batch.column(1)[low:high], restorer))[:, model.classes.index("1")]
                yield pa.RecordBatch.from_arrays([batch.column(0)[low:high], pa.array(score)], ["doc_id", "score"])

    return texts.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of the corpus; a third of the labels, by id, is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    scores = score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
