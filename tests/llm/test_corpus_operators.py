"""Corpus operators on small made-up rows, odd ones included, against plain Python answers."""

import hashlib
import os
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from parquetry.llm import bpe, chat, exact_dedup, jaccard, language, mixing, quality, sharding, substring_dedup, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, label string"
PROSE = " ".join(f"w{i}" for i in range(60))
EDITED = PROSE.replace("w3 ", "other ")
TEXTS = [
    PROSE, PROSE, EDITED, PROSE.upper(), "  ", "", None, "one two", "One  two", "to " * 90, "été\n" * 30,
    f"start {PROSE} end", " ".join(f"x{i}" for i in range(4000)), "a|b <|endoftext|> \x1c z", "x" * 5000, "... 12",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 3 else "s", None, "k", "l") for i, t in enumerate(TEXTS)]
    rows += [rows[0], (None, "no id", None, None, None, None, None)]  # a repeated row and one without an id
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def covered(ws, size, counts):
    found = set()
    for i in range(len(ws) - size + 1):
        if counts[tuple(ws[i : i + size])] > 1:
            found.update(range(i, i + size))
    return found


def windows(texts, size):
    counts = {}
    for t in texts:
        ws = words(t)
        for i in range(len(ws) - size + 1):
            k = tuple(ws[i : i + size])
            counts[k] = counts.get(k, 0) + 1
    return counts


def test_exact_copies(docs):
    rows = docs.collect()
    same = {}
    for r in rows:
        same.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", r.text or ""), []).append(r.doc_id)
    want = sorted((str(r.doc_id), str(min((i for i in g if i is not None), default=None)), len(g)) for r in rows for g in [same[re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")]])
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in exact_dedup.first_copies(docs).collect()) == want
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(same)


def test_digest_index_grows_and_forgets():
    live = exact_dedup.LiveDigests(1)
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    for i, d in enumerate(digests):
        live.insert(d, i, 1)
    assert all(d in live.filter for d in digests) and live.capacity > 64
    for d in digests[:2000]:
        live.delete(d, 1)
    assert set(live.content) == set(digests[2000:]) and all(d in live.filter for d in digests[2000:])


def test_changed_index_names_live_documents(spark):
    made = lambda rows: spark.createDataFrame([(i, hashlib.sha256(t.encode()).digest()) for i, t in rows], "doc_id long, digest binary")
    start = [(i, f"text {i % 7}") for i in range(40)] + [(50 + i, "hot") for i in range(60)]
    steps = [  # made-up changes: inserted, then deleted
        ([(0, "text 0"), (99_999, "new")], [(7, "text 0"), (50, "hot"), (51, "hot"), (1234, "never there")]),
        ([(3, "hot"), (8, "text 1")], [(i, "text 2") for i in range(2, 40, 7)] + [(99_999, "new"), (0, "text 0")]),
        ([(77, "text 2")], [(3, "hot")]),
    ]
    live = Counter(start)
    documents, index = made(start), exact_dedup.build_index(made(start), 4)
    for inserted, deleted in steps:
        index, documents = exact_dedup.change_index(index, documents, made(inserted), made(deleted), 4)
        live.update(inserted)
        live.subtract(deleted)
        live = +live
        want = {hashlib.sha256(t.encode()).digest(): (min(i for i, u in live if u == t), sum(n for (_, u), n in live.items() if u == t)) for _, t in live}
        index = spark.createDataFrame(index.collect(), exact_dedup.INDEX_SCHEMA)
        assert {bytes(r.digest): (r.keep_id, r.copies) for r in index.collect()} == want


def test_curve_visits_neighbouring_cells(spark):
    cells = spark.range(8**3).selectExpr("id % 8 AS a", "id div 8 % 8 AS b", "id div 64 AS c")
    walk = [(r.a, r.b, r.c) for r in sharding._curve_place(cells, ["a", "b", "c"], 3).orderBy("place").collect()]
    assert len(set(walk)) == 8**3
    assert all(sum(abs(x - y) for x, y in zip(one, other)) == 1 for one, other in zip(walk, walk[1:]))


def test_written_shards_can_be_skipped(spark, workdir):
    # Made-up sources that differ only in their last characters.
    rows = [(i, "x" * (i * 37 % 4000), ["de", "en", "fr", None][i % 4], f"common_crawl_20{i // 4 % 20:02}") for i in range(8000)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, lang string, source string")
    sharding.write_shards(docs, f"{workdir}/shards", 20, 60)
    written = spark.read.parquet(f"{workdir}/shards")
    assert Counter(map(tuple, written.drop("shard").collect())) == Counter([*rows, rows[0]])
    counts = [r["count"] for r in written.groupBy("shard").count().collect()]
    assert len(counts) == 20 and max(counts) - min(counts) <= 1
    size = F.length("text")
    edges = written.groupBy(F.input_file_name()).agg(F.min("source"), F.max("source"), F.min("lang"), F.max("lang"), F.min(size), F.max(size)).collect()
    assert len(edges) >= 50
    for low, wanted in ((1, {r[3] for r in rows}), (3, {"de", "en", "fr"}), (5, {10, 2000, 3990})):
        read = [sum(e[low] is not None and e[low] <= v <= e[low + 1] for e in edges) / len(edges) for v in wanted]
        assert sum(read) / len(read) < 0.5


def test_near_duplicates(docs):
    rows = docs.collect()
    sets = []
    for r in rows:
        ws = words(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        sets.append({tuple(ws[i : i + 5]) for i in range(max(len(ws) - 4, 1))} if ws else set())
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            group = [group[i] if g == group[j] else g for g in group]
    first = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    want = sorted((str(r.doc_id), len(s), str(first[g])) for r, s, g in zip(rows, sets, group))
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in jaccard.near_duplicates(docs).collect()) == want


def test_near_duplicates_that_only_their_own_group_can_connect(spark):
    # Made-up triples: the first two texts link; the third often shares their first shingles, but links with neither.
    rows = []
    for i in range(150):
        ws = [f"t{i}w{j}" for j in range(13)]
        rows += [(3 * i, " ".join(ws)), (3 * i + 1, " ".join([*ws[:-1], "end"])), (3 * i + 2, " ".join([ws[0], "second", *ws[2:]]))]
    got = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - 1 if i % 3 == 1 else i for i, _ in rows}


def test_repeated_passages(docs):
    rows = docs.collect()
    counts = windows([r.text for r in rows], 35)
    want = []
    for r in rows:
        ws = words(r.text)
        gone = covered(ws, 35, counts)
        rest = " ".join(w for i, w in enumerate(ws) if i not in gone)
        want.append((str(r.doc_id), len(ws), len(gone), rest))
    got = substring_dedup.drop_repeated_passages(docs).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.text) for r in got) == sorted(want)


def test_quality_counts(docs):
    want = []
    for r in docs.collect():
        ws, lines = words(r.text), [x for x in (r.text or "").split("\n") if words(x)]
        want.append((str(r.doc_id), len(ws), sum(map(len, ws)), len(re.findall(r"[#*$%&|<>]", r.text or "")), len(lines) - len(set(lines)), len(covered(ws, 8, windows([r.text], 8)))))
    got = quality.judge_quality(docs).collect()
    assert sorted((str(r.doc_id), r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == sorted(want)
    assert not any(r.kept and r.base_failed for r in got)


def test_bpe_equals_the_tokenizers_library(docs):
    tokenizers = pytest.importorskip("tokenizers")
    known = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = bpe.encode_documents(docs)
    want = sorted((str(r.doc_id), known.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect())
    assert sorted((str(r.doc_id), r.ids) for r in encoded.collect()) == want
    assert sorted((str(r.doc_id), r.text) for r in bpe.decode_documents(encoded).collect()) == sorted((str(r.doc_id), r.text or "") for r in docs.collect())


def test_shards_hold_equal_counts(docs):
    got = sharding.shard_documents(docs, 4).collect()
    slots = [sorted(r.slot for r in got if r.shard == s) for s in range(4)]
    assert max(map(len, slots)) - min(map(len, slots)) <= 1 and all(s == list(range(len(s))) for s in slots)


def test_conversations_survive_the_prefix_tree(spark):
    # Made-up turns; some hold the template's own marks.
    bad = "\\### user: </turn>\n\\\\ ok: <"
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", bad), (2, 0, "user", "hi"), (2, 1, "assistant", bad), (2, 2, "user", None), (3, 0, "a:b\\", bad), (None, None, None, "x")]
    nodes, paths = chat.prefix_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert nodes.count() == 5  # the first two turns stand once
    got = {r.conv_id: r for r in chat.read_back(nodes, paths).collect()}
    for conv in (1, 2, 3, None):
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        loss = "".join(t for role, t in turns if role == "assistant")
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{a}\n{t}\n" for a, t in turns).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    for n in nodes.collect():  # positions count exactly the text that a node may attend to
        assert n.position == sum(s.end - s.begin for s in n.attends)


def test_languages_and_toxicity_are_learned(spark):
    # Made-up sentences; the rude word is disguised in the texts held out from learning.
    en, de = "the cat sat with the other cats on that mat", "der hund schlief nicht auf dem alten teppich"
    rows = [(i, (en if i % 2 else de) + (" you idiot" if i % 4 < 2 and i < 100 else " you 1d10t" if i % 4 < 2 else ""), "en" if i % 2 else "de") for i in range(120)]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 !", "en"), (902, "", None)], "doc_id long, text string, lang string")
    learn = docs["doc_id"] < 100
    found = {r.doc_id: r for r in language.identify_languages(docs, learn).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows) and {found[i].lang_pred for i in (900, 901, 902)} == {"und"}
    labels = spark.createDataFrame([(i, int(i % 4 < 2)) for i, _, _ in rows], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels, labels["doc_id"] < 100).collect()}
    assert all((score[i] >= 0.7) == (i % 4 < 2) for i in range(120)) and len(score) == 123


def test_disguised_words_are_restored_in_linear_time():
    # Made-up signs and letters; tried from every place, runs this long would take hours.
    counts = np.ones((toxicity.LETTERS,) * 3)
    for word in ("idiot", "hello"):
        for a, b, c in zip(f"`{word}", f"{word}`", f"{word}``"[1:]):
            counts[ord(a) - 96, ord(b) - 96, ord(c) - 96] += 1000
    restorer = toxicity.Restorer(counts)
    assert restorer.text("you 1d10t, h-e-l-l-o") == "you idiot, hello"
    for long in ("*" * 300_000, "! " + "$" * 300_000):
        assert restorer.text(long) == long
    assert restorer.text("a" * 300_000 + "1") == "a"  # one letter, drawn out
    for n in (30, 45, 20_000):  # long words are decoded whole, wherever their signs stand
        assert restorer.text("idiot" * n + "1d10t" + "hello" * n + "he11o") == "idiot" * (n + 1) + "hello" * (n + 1)


def test_every_form_of_disguise_is_restored(spark):
    # Made-up sentences and disguises.
    text = "you are a moron and i think that you idiot talk trash. what an ass, what shit. you fuck up this and that! "
    restorer = toxicity.Restorer(toxicity.letter_runs(spark.createDataFrame([(text * 50,)], "text string")))
    idiot = ["1d107", "idio7", "!diot", "|diot", "i/d/i/o/t", "i,d,i,o,t", "i   d   i   o   t", "iiddiioott", "i*d*i*o*t", "id*ot"]
    want = dict.fromkeys(idiot, "idiot") | {"5h17": "shit", "a$$": "ass", "+rash": "trash", "f*ck": "fuck", "f*c*k": "fuck", "that!!": "that"}
    want |= {"you are a m o r o n": "you are a moron", "y o u i d i o t": "you idiot", "y o u  i d i o t": "you idiot"}
    assert {x: restorer.text(x) for x in want} == want
    assert toxicity.restored(pa.array(list(want)), restorer).to_pylist() == list(want.values())


def test_mixture_meets_its_targets(spark):
    rows = [(i, ("good prose here " if i % 4 else "spam offer now ") * 5) for i in range(400)]
    labels = [(i, "clean" if i % 4 else "rough") for i in range(0, 400, 2)] + [(1, "clean")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = mixing.mixing_rates(docs, spark.createDataFrame(labels, "doc_id long, label string"), {"clean": 0.9, "rough": 0.1}).collect()
    tokens = [sum(r.rate * r.n_tokens * r.shares[k] for r in got) for k in range(2)]
    assert abs(tokens[0] / sum(tokens) - 0.9) < 0.01 and min(r.rate for r in got) >= 0


def test_scarce_domains_meet_their_targets_too(spark):
    # Made-up probabilities: one document in 200 is rough, one in 500 toxic, and the others a little of both.
    rows = [(100, [0.01, 0.97, 0.02] if i % 200 == 0 else [0.02, 0.03, 0.95] if i % 500 == 1 else [0.99 - i % 7 / 1000, 0.006 + i % 7 / 1000, 0.004]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "n_tokens long, shares array<double>")
    got = docs.withColumn("rate", mixing.fit_rates(docs, [0.75, 0.15, 0.1])).collect()
    tokens = np.array([[r.rate * r.n_tokens * s for s in r.shares] for r in got]).sum(0)
    assert np.abs(tokens / tokens.sum() - [0.75, 0.15, 0.1]).max() < 0.005 and min(r.rate for r in got) >= 0


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int, label string")
    for result in (
        exact_dedup.first_copies(none), quality.judge_quality(none), substring_dedup.drop_repeated_passages(none), bpe.encode_documents(none),
        sharding.shard_documents(none), jaccard.near_duplicates(none), language.identify_languages(none, none["doc_id"] > 0),
        toxicity.score_toxicity(none, labels, labels["doc_id"] > 0), mixing.mixing_rates(none, labels.select("doc_id", "label")),
    ):
        assert result.count() == 0
