"""Archive members and archive conversions, on archives built in the test and on the table."""

import gzip
import io
import os
import tarfile
from collections import Counter

import pytest

from parquetry.plans import archives as archive_jobs
from parquetry.sources.archives import archive_members, check_archive
from tests.brute import parse
from tests.conftest import tables
from tests.helpers import assert_same, norm


def make_tar(members):
    """A gzip tar archive holding ``members``: (name, bytes) or (name, None) for a folder."""
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tf:
        for name, data in members:
            info = tarfile.TarInfo(name)
            if data is None:
                info.type = tarfile.DIRTYPE
                tf.addfile(info)
            else:
                info.size = len(data)
                tf.addfile(info, io.BytesIO(data))
    return buf.getvalue()


DOC = b'{"application_number": "1", "decision": "ACCEPTED"}'


def test_members_of_made_up_archives(spark):
    good = make_tar([("2018/", None), ("2018/a.json", DOC), ("2018/notes.txt", b"x"), ("2018/../2018_extra/n.json", DOC)])
    cut = good[: len(good) // 2]
    rows = [
        ("file:/a/2018/good.tar.gz", good),
        ("file:/a/2018/cut.tar.gz", cut),
        ("file:/a/2018/plain.tar.gz", b"not an archive at all"),
        ("file:/a/2018/empty.tar.gz", gzip.compress(b"")),
    ]
    df = spark.createDataFrame(rows, "archive_uri string, content binary")
    got = {(r.archive_uri, r.path): r for r in archive_members(df).collect()}
    assert set(k for k in got if k[0].endswith("good.tar.gz")) == {
        ("file:/a/2018/good.tar.gz", "2018/a.json"),
        ("file:/a/2018/good.tar.gz", "2018/notes.txt"),
        ("file:/a/2018/good.tar.gz", "2018/../2018_extra/n.json"),
    }
    assert got[("file:/a/2018/good.tar.gz", "2018/a.json")].content == DOC
    assert got[("file:/a/2018/good.tar.gz", "2018/a.json")].is_document is True
    assert got[("file:/a/2018/good.tar.gz", "2018/notes.txt")].is_document is False
    for bad in ("cut", "plain"):
        rows_bad = [r for k, r in got.items() if k[0].endswith(f"{bad}.tar.gz")]
        assert len(rows_bad) == 1 and rows_bad[0].path is None and rows_bad[0].error


def test_archive_members_table_against_tarfile(spark):
    import pyarrow.parquet as pq

    d = tables("sf0.01")
    want = Counter()
    for r in pq.read_table(f"{d}/application_archives.parquet").to_pylist():
        try:
            with tarfile.open(fileobj=io.BytesIO(r["content"]), mode="r:gz") as tf:
                members = [(m.name, tf.extractfile(m).read()) for m in tf.getmembers() if m.isreg()]
            gzip.decompress(r["content"])
            for name, data in members:
                want[(r["archive_uri"], name, data, name.endswith(".json"), None)] += 1
        except Exception:
            want[(r["archive_uri"], None, None, None, "error")] += 1
    got = Counter()
    for r in archive_jobs.archive_members(spark, d).collect():
        got[(r.archive_uri, r.path, r.content, r.is_document, None if r.error is None else "error")] += 1
    assert_same(got, want)


def test_archive_inventory(spark):
    d = tables("sf0.01")
    members = archive_jobs.archive_members(spark, d).collect()
    inv = {r.archive_uri: r for r in archive_jobs.archive_inventory(spark, d).collect()}
    by = {}
    for m in members:
        by.setdefault(m.archive_uri, []).append(m)
    assert set(inv) == set(by)
    for uri, ms in by.items():
        r = inv[uri]
        if any(m.error for m in ms):
            assert r.readable is False and r.n_members is None and r.first_members is None and r.length is None
        else:
            paths = sorted(m.path for m in ms)
            assert r.readable and r.n_members == len(ms)
            assert r.n_documents == sum(m.is_document for m in ms)
            assert r.first_members == paths[:5]
            assert r.unsafe_members == sum(p.startswith("/") or ".." in p.split("/") for p in paths)


@pytest.mark.parametrize("folder", [f for f in ("sf0.01", "odd") if os.path.isdir(tables(f))])
def test_archive_funnel_by_year(spark, folder):
    from tests.brute import bad_fields

    d = tables(folder)
    by = {}
    for m in archive_jobs.archive_members(spark, d).collect():
        if m.error or not m.is_document or "/" not in m.path:
            continue
        by.setdefault(m.path.split("/", 1)[0], []).append(m)
    want = {}
    for y, ms in by.items():
        c = Counter()
        keyed = []
        nulls = 0
        for m in ms:
            ok, v = parse(m.content)
            if not ok:
                c["malformed"] += 1
            elif not (isinstance(v.get("decision"), str) and v["decision"] in ("ACCEPTED", "REJECTED")):
                c["filtered"] += 1
            elif bad_fields(v):
                c["mistyped"] += 1
            else:
                c["kept"] += 1
                if v.get("application_number") is None:
                    nulls += 1
                else:
                    keyed.append(v["application_number"])
        dup = len(keyed) - len(set(keyed))
        fo = c["malformed"] + c["filtered"] + c["mistyped"]
        want[y] = (len(ms), c["malformed"], c["filtered"], c["mistyped"], c["kept"], fo, nulls, dup, c["kept"] - dup)
    got = {r.year: tuple(r)[1:] for r in archive_jobs.archive_funnel_by_year(spark, d).collect()}
    assert got == want


def _archive_bytes(names):
    raw = io.BytesIO()
    with tarfile.open(fileobj=raw, mode="w") as tf:
        for n in names:
            info = tarfile.TarInfo(n)
            info.size = 2
            tf.addfile(info, io.BytesIO(b"{}"))
    return raw.getvalue()


@pytest.mark.parametrize("damage", ["header", "boundary", "inside header"])
def test_damaged_tar_data_inside_a_whole_gzip_stream_is_an_error(damage):
    # Made-up archive of four members, 1024 bytes each, damaged at the third.
    data = bytearray(_archive_bytes([f"2018/{i}.json" for i in range(4)]))
    if damage == "header":
        data[2048:2148] = b"x" * 100
    else:
        data = data[: 2048 if damage == "boundary" else 2248]
    assert check_archive(gzip.compress(bytes(data))) is not None
    assert check_archive(gzip.compress(_archive_bytes(["2018/a.json"]))) is None
