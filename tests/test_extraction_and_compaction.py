"""Archives against the document tree, and compaction of a published dataset."""

import gzip
import io
import os
import tarfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from parquetry import schema as S
from parquetry.plans import archives
from tests.brute import Docs, bad_fields, parse
from tests.conftest import tables
from tests.helpers import assert_same, spark_rows

FOLDERS = [f for f in ("sf0.001", "sf0.01", "odd") if os.path.isdir(tables(f))]
ROOT = S.DEFAULT_TREE_ROOT


def compared(packed, files):
    """``packed``: (uri, archive bytes); ``files``: (path, bytes)."""
    tree = {p[len(ROOT) :]: c for p, c in files if p.startswith(ROOT)}
    want, safe = Counter(), set()
    for uri, data in packed:
        try:
            data = gzip.decompress(data)
            with tarfile.open(fileobj=io.BytesIO(data)) as tar:
                members = {m.name: tar.extractfile(m).read() for m in tar if m.isreg()}
        except Exception:
            want[(uri, None, "unreadable")] += 1
            continue
        for path, content in members.items():
            if path.startswith("/") or ".." in path.split("/"):
                outcome = "unsafe"
            else:
                safe.add(path)
                outcome = "missing" if path not in tree else "same" if tree[path] == content else "different"
            want[(uri, path, outcome)] += 1
    want.update((None, p, "extra") for p in tree if p not in safe)
    return want


@pytest.mark.parametrize("folder", FOLDERS)
def test_verify_extraction(spark, folder):
    d = tables(folder)
    rows = lambda name, column: [tuple(r.values()) for r in pq.read_table(f"{d}/{name}.parquet", columns=[column, "content"]).to_pylist()]
    assert_same(spark_rows(archives.verify_extraction(spark, d)), compared(rows("application_archives", "archive_uri"), rows("application_files", "path")))


def test_last_member_of_a_repeated_path_counts(spark, workdir):
    # A made-up archive that holds one path twice, beside one that is cut off.
    def packed(*members):
        out = io.BytesIO()
        with tarfile.open(fileobj=out, mode="w:gz") as tar:
            for name, content in members:
                info = tarfile.TarInfo(name)
                info.size = len(content)
                tar.addfile(info, io.BytesIO(content))
        return out.getvalue()

    found = [("a", packed(("1/x.json", b"old"), ("1/y.txt", b"y"), ("1/x.json", b"new"), ("1/../z", b"z"), ("/abs", b""))), ("b", packed(("1/x.json", b"new"))[:-9])]
    files = [(ROOT + "1/x.json", b"new"), (ROOT + "1/only.json", b""), ("elsewhere/1/y.txt", b"y")]
    spark.createDataFrame([(u, bytearray(c)) for u, c in found], "archive_uri string, content binary").write.parquet(f"{workdir}/application_archives.parquet")
    spark.createDataFrame([(p, bytearray(c)) for p, c in files], "path string, content binary").write.parquet(f"{workdir}/application_files.parquet")
    got = spark_rows(archives.verify_extraction(spark, workdir))
    assert_same(got, compared(found, files))
    assert got[("a", "1/x.json", "same")] == 1 and got[("b", None, "unreadable")] == 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_trace_applications(spark, folder, caplog):
    d = tables(folder)
    loose = Counter(x["key"] for x in Docs(d).kept())
    archived, unreadable = Counter(), 0
    for m in archives.archive_members(spark, d).collect():
        unreadable += m.error is not None
        if m.error is None and m.is_document:
            ok, v = parse(m.content)
            if ok and isinstance(v.get("decision"), str) and v["decision"] in S.ALLOWED_DECISIONS and not bad_fields(v):
                archived[v.get(S.KEY)] += 1
    published = Counter(pq.read_table(f"{d}/published_applications.parquet", columns=[S.KEY])[S.KEY].to_pylist())
    want = Counter()
    for key in (loose.keys() | archived.keys() | published.keys()) - {None}:
        state = "unpublished" if not published[key] else "covered" if loose[key] or archived[key] else "no_source"
        want[(key, loose[key], archived[key], published[key], state)] += 1
    assert want
    assert_same(spark_rows(archives.trace_applications(spark, d)), want)
    assert (f"unreadable archives: {unreadable}" in caplog.text) == (unreadable > 0)
