"""Quality rules that vote or abstain, weighed by accuracies that expectation-maximisation estimates.

Each rule looks at a few counts of a text and votes for good, for bad, or not at all. No
labels are needed: how often rules agree tells how far each can be trusted. A document is
kept when its posterior probability of being good is at least one half, instead of having
to pass every rule. All work on documents is done by DataFrame expressions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parquetry.llm.tables import row_key, stored
from parquetry.sources.tables import table

BLANK = "[\\x20\\x09-\\x0D]+"
# Written out one by one: a set of single characters matches far faster than one of ranges.
NOT_MARKS = "[^!\"#$%&'()*+,\\-./:;<=>?@\\[\\\\\\]\\^_`{|}~]+"
WINDOW = 8

# Rule name: (condition for a vote for bad, condition for a vote for good); otherwise it abstains.
RULES = {
    "symbols": ("n_symbols > 0.1 * n_words", "n_symbols <= 0.01 * n_words"),
    "repeated_lines": ("n_dup_lines > 0.3 * n_lines", "n_dup_lines = 0 AND n_lines > 2"),
    "repeated_words": ("n_repeat_words > 0.15 * n_words", "n_repeat_words <= 0.02 * n_words"),
    "capitals": ("n_capitals > 0.3 * word_chars", "n_capitals BETWEEN 1 AND 0.1 * word_chars"),
    "marks": ("n_marks > 0.1 * word_chars", "n_marks BETWEEN 1 AND 0.06 * word_chars"),
    "word_length": ("word_chars < 3 * n_words OR word_chars > 12 * n_words", "word_chars BETWEEN 4 * n_words AND 9 * n_words"),
    "length": ("n_words < 20", "n_words >= 50"),
}


def _bind(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``value``, evaluated once, under ``name``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _pairs(codes: str, apart: int) -> str:
    """SQL for the fingerprint of each element together with the one ``apart`` places on."""
    return f"transform(slice({codes}, 1, greatest(size({codes}) - {apart}, 0)), (x, i) -> xxhash64(x, {codes}[i + {apart}]))"


# Words inside windows whose fingerprint stands at two places or more: sort (fingerprint, place),
# keep places whose neighbour has the same fingerprint, and add up what each adds to the cover.
_PLACES = """sort_array(transform(filter(s, (e, k) ->
    (k > 0 AND s[greatest(k - 1, 0)].x = e.x) OR (k < size(s) - 1 AND s[least(k + 1, size(s) - 1)].x = e.x)), e -> e.i))"""
_COVER = f"""aggregate(transform(p, (at, k) ->
    if(k = size(p) - 1, {WINDOW}, least({WINDOW}, p[least(k + 1, size(p) - 1)] - at))), 0L, (a, b) -> a + b)"""
_SORTED = "sort_array(transform(w8, (x, i) -> struct(x AS x, i AS i)))"
_COVERED = f"CASE WHEN size(array_distinct(w8)) = size(w8) THEN 0L ELSE {_bind('s', _SORTED, _bind('p', _PLACES, _COVER))} END"
# Fingerprints of eight words from those of four, of four from two, of two from one.
N_REPEAT_WORDS = _bind("w1", "transform(words, w -> xxhash64(w))", _bind("w2", _pairs("w1", 1), _bind("w4", _pairs("w2", 2), _bind("w8", _pairs("w4", 4), _COVERED))))


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that the rules read; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "doc_id",
        row_key().alias("key"),
        F.inline(F.array(F.struct(
            F.array_remove(F.split(text, BLANK), "").alias("words"),
            F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]")).alias("lines"),
            F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            F.length(F.regexp_replace(text, "[^\\p{Lu}]+", "")).cast("long").alias("n_capitals"),
            F.length(F.regexp_replace(text, NOT_MARKS, "")).cast("long").alias("n_marks"),
        ))),
    )
    return split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(N_REPEAT_WORDS).alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        "n_capitals",
        "n_marks",
        "key",
    )


def votes(counts: DataFrame, rules: dict[str, tuple[str, str]] = RULES) -> DataFrame:
    """Add one column ``vote_<rule>`` per rule: 1 for good, -1 for bad, 0 where it abstains."""
    return counts.withColumns({f"vote_{k}": F.expr(f"CASE WHEN {bad} THEN -1 WHEN {good} THEN 1 ELSE 0 END") for k, (bad, good) in rules.items()})


def _log_odds(names: list[str], model: dict[str, float]) -> Column:
    """Log odds of good from the votes under the model's rates; an abstention says nothing."""
    def term(k: str) -> Column:
        good, bad = F.lit(model[f"{k}_good"]), F.lit(model[f"{k}_bad"])
        return F.when(F.col(k) == 1, F.log(good / (1 - bad))).when(F.col(k) == -1, F.log((1 - good) / bad)).otherwise(0.0)

    return reduce(lambda a, b: a + b, map(term, names), F.log(F.lit(model["prior"] / (1 - model["prior"]))))


def rule_accuracies(voted: DataFrame, rounds: int = 12) -> dict[str, float]:
    """Estimate, without labels, how often each rule is right on good and on bad documents.

    Spark counts the documents of each pattern of votes. There are at most 3 to the number of
    rules such patterns, whatever the corpus holds, and the estimation works on these few numbers.
    """
    names = [c for c in voted.columns if c.startswith("vote_")]
    patterns = [(r[:-1], r["count"]) for r in voted.groupBy(*names).count().collect()]
    total = sum(n for _, n in patterns)
    # A start that says what rules are for: they seldom accuse a good text, and each sees some kinds of bad text only.
    model = {"prior": 0.8} | {f"{k}_{side}": rate for k in names for side, rate in (("good", 0.97), ("bad", 0.5))}
    inside = lambda x: min(max(x, 0.005), 0.995)
    for _ in range(rounds if total else 0):
        odds = math.log(model["prior"] / (1 - model["prior"]))
        worth = [{1: math.log(model[f"{k}_good"] / (1 - model[f"{k}_bad"])), -1: math.log((1 - model[f"{k}_good"]) / model[f"{k}_bad"]), 0: 0.0} for k in names]
        good = [n / (1 + math.exp(-odds - sum(w[v] for w, v in zip(worth, vote, strict=True)))) for vote, n in patterns]
        model = {"prior": inside(sum(good) / total)}
        for i, k in enumerate(names):
            for side, right in (("good", 1), ("bad", -1)):
                weights = [(vote[i], g if side == "good" else n - g) for (vote, n), g in zip(patterns, good, strict=True)]
                yes, no = (sum(w for v, w in weights if v == way) for way in (right, -right))
                model[f"{k}_{side}"] = inside((yes + 1) / (yes + no + 2))
    return model


def judge_quality(docs: DataFrame, rules: dict[str, tuple[str, str]] = RULES, keep_from: float = 0.5) -> DataFrame:
    """Per document its counts, ``base_failed``, the posterior ``quality``, ``kept`` and its row key.

    ``base_failed`` marks texts under 20 words or with over 30 % of their words in repeated
    windows of eight words; those are never kept. Empty and null texts have no words and fail.
    Repeated rows are judged alike; an empty table gives an empty result.
    """
    counts = stored(text_counts(docs), "text-counts")
    voted = votes(counts, rules)
    model = rule_accuracies(voted)
    names = [c for c in voted.columns if c.startswith("vote_")]
    failed = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    judged = voted.withColumn("quality", 1 / (1 + F.exp(-_log_odds(names, model)))).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= keep_from)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality", *names, "key"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of the corpus: counts, posterior quality and whether it is kept."""
    return judge_quality(table(spark, folder, "documents")).drop("key")
