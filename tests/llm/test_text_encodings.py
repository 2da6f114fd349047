"""Pieces, rearranged texts and phrases on small made-up rows, odd ones included, against plain answers."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from parquetry.llm import infilling, phrases, pieces

SCHEMA = "doc_id long, text string, lang string, rank long, ids string, n long"  # some names also stand in results


def made_up_texts(parts, n, most=50):
    pick = random.Random(5)
    return ["".join(pick.choice(parts) for _ in range(pick.randrange(most))) for _ in range(n)]


def rows_of(texts, langs=("en", None, "fr")):
    rows = [(i, t, langs[i % len(langs)], None, "x", None) for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, "no id", None, None, None, None)]  # a repeated row and one without an id


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


ODD = ["a", "the", "ing", "  ", " ", "é", "\n", "▁", "12", ".", "😀", "中文", "ⴰ", "\x00", "==", "́", "<s>", "²", "क्"]
LONG = ["x" * 1_100_000, " " * 300_001, "ab cd, " * 200_000, "中文" * 70_000 + "ⴰ"]


def test_pieces_equal_those_of_the_library(spark, library):
    rows = rows_of([None, "", *made_up_texts(ODD, 400), *LONG])
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    want = []
    for r in rows:
        ids = library.encode(r[1] or "", add_bos=True, add_eos=True)
        decoded = library.decode(ids).encode()
        want.append((str(r[0]), len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest()))
    assert sorted((str(r[0]), *r[1:]) for r in pieces.token_digests(docs).collect()) == sorted(want)
    assert pieces.token_digests(docs.limit(0)).count() == 0


def test_encoded_documents_decode_again(spark):
    rows = rows_of(["a  b", "", None, "tab\tend ", "中 ⴰ"])
    encoded = pieces.encode_documents(spark.createDataFrame(rows, SCHEMA))
    assert sorted((str(r.doc_id), r.text) for r in pieces.decode_documents(encoded).collect()) == sorted((str(r[0]), r[1] or "") for r in rows)


def test_any_ids_decode_as_in_the_library(library):
    own = pieces.piece_model(pieces.read_piece_model())
    pick = random.Random(6)
    for _ in range(3000):  # made-up ids, most of which no text gives
        ids = [pick.choice([0, 1, 2, 259, pick.randrange(3, 259), pick.randrange(32_000)]) for _ in range(pick.randrange(9))]
        assert b"".join(own.decode(iter([np.array(ids, "<u4").tobytes()]))).decode() == library.decode(ids)


def rearranged(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return str(doc_id), len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return str(doc_id), len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return str(doc_id), len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts(spark):
    rows = rows_of([None, "", *made_up_texts(["a", "Zz", " ", "é", "😀", "<", "P", ">", "S>", "M", "\n", "longword" * 9], 600), "é " * 600_000, "a" * 900_000 + " b" * 200_000])
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    formed = infilling.fill_in_middle(docs).withColumn("restored", infilling.restored_text()).collect()
    assert sorted((str(r.doc_id), *r[1:6]) for r in formed) == sorted(rearranged(*r[:2]) for r in rows)
    assert sorted((str(r.doc_id), r.restored) for r in formed) == sorted((str(r[0]), r[1] or "") for r in rows)
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


def test_rank_index_gives_every_place():
    pick = np.random.default_rng(7)
    steps = np.where(pick.random(20_000) < 0.001, pick.integers(1, 100_000, 20_000), pick.integers(0, 9, 20_000))
    places = np.cumsum(steps)
    index = infilling.RankIndex()
    for part in np.split(places, [0, 1, 3000, 3001, 15_000]):
        index.add(part)
    assert (index.places(np.arange(len(places))) == places).all()


def best_phrases(rows, least, most):
    count, total, found = defaultdict(Counter), Counter(), []
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in (1, 2, 3):
                count[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, f in count.items():
        inside = {part for p, a in f.items() if len(p) == 3 and a >= least for part in (p[:2], p[1:]) if 100 * a >= 50 * f[part]}
        ranked = []
        for p in (p for p, a in f.items() if len(p) > 1 and a >= least and p not in inside):
            score, k = min((1_000_000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:most], 1):
            found.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


def test_phrases(spark):
    rows = rows_of([None, "", *made_up_texts(["a ", "B ", "c", "É ", ". ", "\n", "a b ", "b\t", "  ", "d e f "], 500), "hot pair " * 20_000])
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for least, most in ((2, 60), (10, 2000)):
        want = best_phrases(rows, least, most)
        assert want and sorted(map(tuple, phrases.collocations(docs, least, most).collect())) == want
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_words_that_share_a_code_get_new_ones(spark, monkeypatch):
    # Made-up fault: the first seed gives all words one code.
    monkeypatch.setattr(phrases, "_vocabulary", lambda texts, seed, own=phrases._vocabulary: own(texts, seed).withColumn("code", F.lit(1) if seed == 0 else F.col("code")))
    found, seed = phrases.vocabulary(spark.createDataFrame([("en", "one two")], "lang string, text string"))
    assert seed == 1 and found.count() == 2
