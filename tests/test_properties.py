"""Properties over generated documents: Spark's statuses equal the brute-force ones,
the funnel adds up, and deduplication does not depend on partitioning.

All documents here are generated for the test.
"""

import datetime
import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parquetry import schema as S
from parquetry.operators import audit as A
from parquetry.operators.dedup import first_per_key
from parquetry.operators.documents import classify, conform
from parquetry.sources.files import scan_documents
from tests.brute import bad_fields, parse

ROOT = "file:/g/"

scalar = st.one_of(st.none(), st.text(max_size=6), st.integers(-5, 5), st.booleans(), st.floats(allow_nan=False, allow_infinity=False, width=16))
decision = st.one_of(st.sampled_from(["ACCEPTED", "REJECTED", "accepted", " ACCEPTED", "PENDING", "CONT-ACCEPTED", ""]), scalar)
labels = st.one_of(st.none(), st.text(max_size=3), st.lists(st.one_of(st.none(), st.text(max_size=3), st.integers(0, 3)), max_size=3))
inventor = st.one_of(
    st.none(),
    st.dictionaries(st.sampled_from([*S.INVENTOR_FIELDS, "zip"]), st.one_of(st.none(), st.text(max_size=3), st.integers(0, 9)), max_size=4),
    st.integers(0, 3),
)
document = st.fixed_dictionaries(
    {},
    optional={
        "application_number": st.one_of(st.sampled_from(["1", "2", "3", " 1", ""]), st.integers(1, 3), st.none()),
        "decision": decision,
        "title": scalar,
        "Title": scalar,
        "cpc_labels": labels,
        "inventor_list": st.one_of(st.none(), st.lists(inventor, max_size=3), st.text(max_size=2)),
        "claims": scalar,
    },
)


def render(doc: dict, style: int) -> bytes:
    text = json.dumps(doc, indent=2 if style == 1 else None, ensure_ascii=style != 2)
    if style == 3:
        text = text[:-1]  # cut off: not one complete object
    if style == 4:
        text = text + " trailing"
    return text.encode("utf-8")


files_strategy = st.lists(st.tuples(document, st.integers(0, 6)), min_size=1, max_size=25)


def frame(spark, items):
    ts = datetime.datetime(2024, 1, 1)
    rows = [(f"{ROOT}2018/d{i:03d}.json", ts, 0, render(d, style)) for i, (d, style) in enumerate(items)]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def brute_status(content: bytes):
    ok, v = parse(content)
    if not ok:
        return "malformed", None
    dec = v.get("decision")
    if not (isinstance(dec, str) and dec in S.ALLOWED_DECISIONS):
        return "filtered", None
    if bad_fields(v):
        return "mistyped", None
    return "kept", v.get(S.KEY)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files_strategy)
def test_statuses_match_brute_force(spark, items):
    df = frame(spark, items)
    got = {r.path: (r.status, r[S.KEY]) for r in classify(scan_documents(df, ROOT)).select("path", "status", S.KEY).collect()}
    want = {r[0]: brute_status(r[3]) for r in df.collect()}
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files_strategy, st.integers(1, 5))
def test_funnel_laws_and_dedup_independent_of_partitioning(spark, items, parts):
    df = frame(spark, items)
    c = classify(scan_documents(df, ROOT))
    f = A.funnel(c).first()
    assert f.scanned == f.kept + f.filtered_out and f.kept == f.written + f.duplicates
    recs = conform(c)
    one = first_per_key(recs, S.KEY, ["path"], null_tiebreak=["path"])
    many = first_per_key(recs.repartition(parts), S.KEY, ["path"], null_tiebreak=["path"])
    assert Counter(map(tuple, one.select("path").collect())) == Counter(map(tuple, many.select("path").collect()))
    assert one.count() == f.written
    again = first_per_key(one, S.KEY, ["path"], null_tiebreak=["path"])
    assert sorted(r.path for r in again.collect()) == sorted(r.path for r in one.collect())


member_name = st.sampled_from(["2018/a.json", "2018/b.JSON", "2018/sub/c.json", "2018/../x/d.json", "2018/n.txt", "2018/a.json"])
archive_strategy = st.lists(
    st.tuples(
        st.lists(st.tuples(member_name, st.binary(max_size=40)), max_size=5),
        st.one_of(st.none(), st.floats(0.05, 0.95)),
        st.one_of(st.none(), st.floats(0.1, 0.9)),
    ),
    min_size=1,
    max_size=4,
)


def _tar(members):
    import io
    import tarfile

    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tf:
        info = tarfile.TarInfo("2018/")
        info.type = tarfile.DIRTYPE
        tf.addfile(info)
        for name, data in members:
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tf.addfile(info, io.BytesIO(data))
    return buf.getvalue()


def _reference_members(uri, data):
    import gzip
    import io
    import tarfile

    try:
        gzip.decompress(data)
        with tarfile.open(fileobj=io.BytesIO(data), mode="r:gz") as tf:
            return [(uri, m.name, tf.extractfile(m).read(), m.name.endswith(".json"), False) for m in tf.getmembers() if m.isreg()]
    except Exception:
        return [(uri, None, None, None, True)]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(archive_strategy)
def test_archive_members_match_a_whole_file_read(spark, archives):
    from parquetry.sources.archives import archive_members

    rows = []
    for i, (members, cut, flip) in enumerate(archives):
        data = _tar(members)
        if flip is not None:
            # Deliberately corrupted bytes in the middle of the compressed stream.
            at = int(len(data) * flip)
            data = data[:at] + bytes([data[at] ^ 0xFF]) + data[at + 1 :]
        if cut is not None:
            data = data[: max(1, int(len(data) * cut))]
        rows.append((f"file:/g/2018/{i}.tar.gz", data))
    df = spark.createDataFrame(rows, "archive_uri string, content binary")
    got = Counter(
        (r.archive_uri, r.path, r.content, r.is_document, r.error is not None) for r in archive_members(df).collect()
    )
    want = Counter(x for uri, data in rows for x in _reference_members(uri, data))
    assert got == want


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files_strategy, st.lists(st.integers(0, 2), min_size=25, max_size=25))
def test_streaming_upsert_equals_batch(spark, items, arrival):
    import tempfile

    from parquetry.streaming import jobs

    run = tempfile.mkdtemp(prefix="parquetry-prop-")
    df = frame(spark, items).withColumn("__i", F.monotonically_increasing_id())
    rows = df.collect()
    for part in range(3):
        mine = [r for i, r in enumerate(rows) if arrival[i % len(arrival)] == part]
        if mine:
            spark.createDataFrame([tuple(r)[:4] for r in mine], df.drop("__i").schema).coalesce(1).write.mode("append").parquet(f"{run}/in")
    got = jobs.convert_upsert(spark, f"{run}/in", f"{run}/cp", f"{run}/out", root=ROOT, max_files_per_trigger=1)
    batch = first_per_key(conform(classify(scan_documents(frame(spark, items), ROOT))), S.KEY, ["path"], null_tiebreak=["path"])
    assert Counter(map(tuple, got.select("path", S.KEY).collect())) == Counter(map(tuple, batch.select("path", S.KEY).collect()))
