"""Laws of the jobs over published records: idempotence, bounds of estimates, groups."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from parquetry import schema as S
from parquetry.operators import profile as Pf
from parquetry.operators import records as R
from parquetry.plans import published
from parquetry.sources.tables import table
from tests.conftest import tables
from tests.helpers import spark_rows

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(tables(f))]


@pytest.mark.parametrize("folder", FOLDERS)
def test_dedup_by_key_laws(spark, folder):
    d = tables(folder)
    src = table(spark, d, "published_applications")
    out = published.dedup_by_key(spark, d)
    rows = src.collect()
    nulls = sum(1 for r in rows if r[S.KEY] is None)
    keys = {r[S.KEY] for r in rows if r[S.KEY] is not None}
    assert out.count() == nulls + len(keys)
    assert Pf.duplicate_summary(out, S.KEY).first().asDict() == {"duplicate_keys": 0, "duplicate_rows": 0}
    best = {}
    for r in rows:
        k = r[S.KEY]
        if k is None:
            continue
        rank = (r["year"], r["publication_number"] is None, r["publication_number"] or "")
        best[k] = min(best.get(k, rank), rank)
    for r in out.where(f"{S.KEY} IS NOT NULL").collect():
        assert (r["year"], r["publication_number"] is None, r["publication_number"] or "") == best[r[S.KEY]]
    assert spark_rows(R.earliest_versions(out)) == spark_rows(out)


@pytest.mark.parametrize("folder", FOLDERS)
def test_fill_missing_is_idempotent(spark, folder):
    once = published.fill_missing_values(spark, tables(folder))
    assert spark_rows(R.fill_missing(once)) == spark_rows(once)


@pytest.mark.parametrize("folder", FOLDERS)
def test_duplicate_samples(spark, folder):
    d = tables(folder)
    rows = spark_rows(table(spark, d, "published_applications"))
    counts = Counter()
    for r, n in rows.items():
        if r[0] is not None:
            counts[r[0]] += n
    dups = sorted(k for k, n in counts.items() if n > 1)[:5]
    got = spark_rows(published.duplicate_samples(spark, d))
    assert sorted({r[0] for r in got}) == dups
    for k in dups:
        mine = Counter({r: n for r, n in got.items() if r[0] == k})
        assert sum(mine.values()) == 2
        for r, n in mine.items():
            assert rows[r] >= n


@pytest.mark.parametrize("folder", FOLDERS)
def test_preview_rows(spark, folder):
    d = tables(folder)
    rows = spark_rows(table(spark, d, "published_applications"))
    got = spark_rows(published.preview_rows(spark, d))
    assert sum(got.values()) == min(5, sum(rows.values()))
    assert all(rows[r] >= n for r, n in got.items())


@pytest.mark.parametrize("folder", ["sf0.1", "sf0.01"])
def test_estimates_within_bounds(spark, folder):
    d = tables(folder)
    t = pq.read_table(f"{d}/published_applications.parquet", columns=[S.KEY, "full_description"]).to_pylist()
    keys = [r[S.KEY] for r in t if r[S.KEY] is not None]
    (row,) = published.approx_distinct_keys(spark, d).collect()
    assert abs(row.approx_keys - len(set(keys))) <= 0.05 * len(set(keys))
    assert row.exact_rows == len(t)
    n = len(keys)
    freq = Counter(keys)
    got = {r[S.KEY]: r.n_est for r in published.approx_frequent_keys(spark, d).collect()}
    for k, f in freq.items():
        if f >= 0.01 * n:
            assert k in got
        if f < 0.009 * n:
            assert k not in got
    for k, est in got.items():
        assert freq[k] - 0.001 * n <= est <= freq[k]
    lengths = sorted(len(r["full_description"]) for r in t if r["full_description"] is not None)
    for r in published.approx_description_length_quantiles(spark, d).collect():
        assert r.n_chars in lengths
        ranks = [i for i, v in enumerate(lengths) if v == r.n_chars]
        target = r.q * len(lengths)
        assert min(abs(i - target) for i in ranks + [ranks[-1] + 1]) <= 0.01 * len(lengths) + 1


def _union_find(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for k, pub, pat in rows:
        parent.setdefault(k, k)
        for kind, v in (("p", pub), ("t", pat)):
            if v is None or v in ("", "None"):
                continue
            if (kind, v) in owners:
                a, b = find(k), find(owners[(kind, v)])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owners[(kind, v)] = k
    groups = Counter(find(k) for k in parent)
    return {k: (min(x for x in parent if find(x) == find(k)), groups[find(k)]) for k in parent}


@pytest.mark.parametrize("folder", FOLDERS)
def test_linked_application_groups(spark, folder):
    d = tables(folder)
    t = pq.read_table(f"{d}/published_applications.parquet", columns=[S.KEY, "publication_number", "patent_number"]).to_pylist()
    want = _union_find([(r[S.KEY], r["publication_number"], r["patent_number"]) for r in t if r[S.KEY] is not None])
    got = {r[S.KEY]: (r.group_key, r.group_size) for r in published.linked_application_groups(spark, d).collect()}
    assert got == want


def test_linked_groups_chain(spark):
    # Made-up rows: a chain 1-2 (publication), 2-3 (patent), and a loner 4.
    from parquetry.operators.graph import connected_groups, key_value_pairs

    rows = [("1", "P1", None), ("2", "P1", "G2"), ("3", None, "G2"), ("4", "P4", ""), ("5", "None", "None")]
    df = spark.createDataFrame(rows, "application_number string, publication_number string, patent_number string")
    pairs = key_value_pairs(df, S.KEY, ["publication_number", "patent_number"])
    got = {r[S.KEY]: (r.group_key, r.group_size) for r in connected_groups(df.select(S.KEY), pairs).collect()}
    assert got == {"1": ("1", 3), "2": ("1", 3), "3": ("1", 3), "4": ("4", 1), "5": ("5", 1)}


def test_linked_groups_long_chain(spark):
    # Made-up rows: keys k000..k119 chained by shared publication numbers, in shuffled order.
    import random

    from parquetry.operators.graph import connected_groups, key_value_pairs

    n = 120
    rows = [(f"k{i:03d}", f"P{i}", f"G{i + 1}" if i + 1 < n else None) for i in range(n)]
    rows += [(f"k{i:03d}", f"P{i - 1}", None) for i in range(1, n)]
    random.Random(3).shuffle(rows)
    df = spark.createDataFrame(rows, "application_number string, publication_number string, patent_number string")
    pairs = key_value_pairs(df, S.KEY, ["publication_number", "patent_number"])
    got = {r[S.KEY]: (r.group_key, r.group_size) for r in connected_groups(df.select(S.KEY), pairs).collect()}
    assert got == {f"k{i:03d}": ("k000", n) for i in range(n)}


def test_frequent_keys_bounds_on_many_small_partitions(spark):
    # Made-up keys: a hot key, a few warm ones and a long tail, spread over 12 partitions.
    import random

    from parquetry.operators.sketches import frequent_keys

    rnd = random.Random(5)
    keys = ["hot"] * 3000 + [f"w{i}" for i in range(6) for _ in range(130)] + [f"t{rnd.randrange(9000)}" for _ in range(6000)]
    rnd.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "application_number string").repartition(12)
    n = len(keys)
    f = Counter(keys)
    s, e = 0.01, 0.002
    got = {r.application_number: r.n_est for r in frequent_keys(df, support=s, error=e).collect()}
    for k, c in f.items():
        if c >= s * n:
            assert k in got
        if c < (s - e) * n:
            assert k not in got
    for k, est in got.items():
        assert f[k] - e * n <= est <= f[k]
