"""Version chains and resolved people against brute-force answers, on the tables and on made-up rows."""

import datetime
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from parquetry import schema as S
from parquetry.operators.history import version_chains
from parquetry.operators.people import resolve_people
from parquetry.operators.search import search
from parquetry.plans import documents, published
from tests.brute import Docs, record
from tests.conftest import tables
from tests.helpers import assert_same, norm, spark_rows

FOLDERS = [f for f in ("sf0.001", "sf0.01", "odd") if os.path.isdir(tables(f))]


def date(text):
    try:
        return datetime.datetime.strptime(text, "%Y%m%d").date() if len(text or "") == 8 and text.isascii() and text.isdigit() else None
    except ValueError:
        return None


def chains(found):
    """``found``: (path, record tuple) of kept records."""
    keys, want = {}, Counter()
    for path, r in sorted(found, key=lambda x: x[0].encode()):
        if r[0] is not None:
            keys.setdefault(r[0], {}).setdefault(repr(r), (path, r))
    for versions in keys.values():
        chain = sorted(versions.values(), key=lambda v: (date(v[1][5]) or datetime.date.min, v[0].encode()))
        for i, (path, r) in enumerate(chain):
            changed = tuple(n for n, a, b in zip(S.RECORD_FIELDS, r, chain[i - 1][1]) if a != b) if i else ()
            until = date(chain[i + 1][1][5]) if i + 1 < len(chain) else None
            want[(i + 1, path, date(r[5]), until, changed, *map(norm, r))] += 1
    return want


@pytest.mark.parametrize("folder", FOLDERS)
def test_application_history(spark, folder):
    d = tables(folder)
    want = chains([(x["path"], record(x["doc"])) for x in Docs(d).kept()])
    assert_same(spark_rows(documents.application_history(spark, d)), want)


def test_history_of_one_frequent_application(spark):
    # Made-up records: one key holds nearly all, so it spans many ranges.
    rows = []
    for i in range(600):
        r = [None] * 24
        r[0], r[2], r[5], r[7] = ("1" if i % 50 else str(i)), f"title {i % 90}", ["20200101", "", "20191231", None, "2020010"][i % 5], [None, [], ["a"], [None, "a"]][i % 4]
        rows.append((f"p{i}", *r))
    df = spark.createDataFrame(rows, f"path string, {S.record_ddl()}")
    assert_same(spark_rows(version_chains(df.repartition(5))), chains([(r[0], r[1:]) for r in rows]))


def people(rows):
    plain = lambda x: (x or "").strip().lower()
    count, beside = Counter(), {}
    for team in rows:
        found = {tuple(plain(e[f]) for f in ("inventor_name_first", "inventor_name_last", "inventor_city", "inventor_country")) for e in team or [] if e}
        found = {m for m in found if m[0] and m[1]}
        count.update(found)
        for m in found:
            beside.setdefault(m, set()).update((m[:2], o[:2]) for o in found if o[:2] != m[:2])
    person = {m: m for m in count}
    holders = {}
    for m, pairs in beside.items():
        for p in pairs:
            holders.setdefault(p, []).append(m)

    def root(m):
        while person[m] != m:
            m = person[m]
        return m

    for same in holders.values():
        for m in same[1:]:
            a, b = sorted((root(same[0]), root(m)), key=lambda x: (x[2].encode(), x[3].encode()))
            person[b] = a
    return Counter((*m, n, *root(m)[2:]) for m, n in count.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_resolve_inventors(spark, folder):
    d = tables(folder)
    rows = pq.read_table(f"{d}/published_applications.parquet", columns=["inventor_list"]).column(0).to_pylist()
    assert_same(spark_rows(published.resolve_inventors(spark, d)), people(rows))


def test_people_with_one_very_frequent_name(spark):
    # Made-up inventors: "Ann Lee" stands in every row, in a new city each time.
    entry = lambda first, last, city: (city, "US", first, last, None)
    rows = [([entry(" Ann", "LEE ", f"c{i}"), entry("Bo", f"x{i % 40}", "d"), None, entry("", "y", "d")],) for i in range(400)] + [(None,), ([],)]
    df = spark.createDataFrame(rows, f"inventor_list {S.RECORD_SCHEMA['inventor_list'].dataType.simpleString()}")
    want = people([[e and dict(zip(S.INVENTOR_FIELDS, e)) for e in r[0] or []] for r in rows])
    assert_same(spark_rows(resolve_people(df)), want)


def test_search_without_words_or_rows(spark):
    df = spark.createDataFrame([("1", "Tree, tree", None, "a"), (None, "tree", None, None)], "application_number string, title string, abstract string, full_description string")
    assert search(df, "...", 5).count() == 0
    assert search(df.limit(0), "tree", 5).count() == 0
    assert [r[:2] for r in search(df, "TREE tree", 5).collect()] == [(1, "1")]
