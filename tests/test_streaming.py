"""Streaming jobs equal their batch counterparts, and survive a stop and restart."""

import os
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from parquetry import schema as S
from parquetry.plans import documents
from parquetry.sources.tables import table
from parquetry.streaming import jobs
from tests.brute import Docs, record
from tests.conftest import tables
from tests.helpers import assert_same, norm, spark_rows


def land(spark, folder, name, key, landing, n, part):
    """Write every ``n``-th share (number ``part``) of a table as one new file in ``landing``."""
    df = table(spark, folder, name).where(F.abs(F.xxhash64(key)) % n == part)
    df.coalesce(1).write.mode("append").parquet(landing)


def test_convert_upsert_equals_batch_and_restarts(spark, workdir):
    d = tables("sf0.01")
    landing, cp, out = f"{workdir}/in", f"{workdir}/cp", f"{workdir}/out"
    for part in range(2):
        land(spark, d, "application_files", "path", landing, 3, part)
    first = jobs.convert_upsert(spark, landing, cp, out, max_files_per_trigger=1)
    n_first = first.count()
    land(spark, d, "application_files", "path", landing, 3, 2)
    done = jobs.convert_upsert(spark, landing, cp, out, max_files_per_trigger=1)
    docs = Docs(d)
    want = Counter(norm((p, *record(docs.info[p]["doc"]))) for p in docs.winners())
    assert_same(spark_rows(done), want)
    assert n_first <= done.count()
    funnel = jobs.funnel_per_batch(spark, out).agg(*[F.sum(c).alias(c) for c in ("scanned", *S.STATUSES)]).first()
    assert funnel.scanned == len(docs.files)
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert quarantined == funnel.malformed + funnel.filtered + funnel.mistyped


def test_status_counts_by_day_counts_each_file_once(spark, workdir):
    d = tables("sf0.01")
    landing, cp, out = f"{workdir}/in", f"{workdir}/cp", f"{workdir}/out"
    land(spark, d, "application_files", "path", landing, 2, 0)
    jobs.status_counts_by_day(spark, landing, cp, out, max_files_per_trigger=1)
    land(spark, d, "application_files", "path", landing, 2, 1)
    got = jobs.status_counts_by_day(spark, landing, cp, out, max_files_per_trigger=1)
    st = documents.document_status(spark, d)
    files = table(spark, d, "application_files").select("path", F.to_date("modification_time").alias("day"))
    want = spark_rows(st.join(files, "path").groupBy("day", "status").count())
    assert_same(spark_rows(got.select("day", "status", "n")), want)


def test_windowed_counts_drop_files_behind_the_watermark(spark, workdir):
    import datetime as dt

    from parquetry.streaming.sources import FILE_SCHEMA

    landing, cp, out = f"{workdir}/in", f"{workdir}/cp", f"{workdir}/out"
    root = "file:/t/"

    def files(rows):
        # Made-up file rows; only path and modification time matter here.
        data = [(f"{root}2024/{n}.json", t, 2, b"{}") for n, t in rows]
        spark.createDataFrame(data, FILE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        # The stream takes landed files in order of their modification time, kept to the second.
        time.sleep(1.5)

    t = dt.datetime
    files([("a", t(2024, 6, 1, 10, 5)), ("b", t(2024, 6, 1, 10, 50)), ("c", t(2024, 6, 3, 12, 0))])
    files([("d", t(2024, 6, 5, 9, 0))])
    # Late rows are judged against the watermark the previous batch ran with (2024-06-02 12:00
    # here), which has passed this file's hour, so it is dropped.
    files([("late", t(2024, 6, 1, 10, 30)), ("e", t(2024, 6, 9, 0, 0))])
    got = jobs.windowed_counts_with_watermark(spark, landing, cp, out, root=root, watermark="1 day", max_files_per_trigger=1)
    rows = {(r.window_start, r.n_files) for r in got.collect()}
    assert (t(2024, 6, 1, 10, 0), 2) in rows
    assert (t(2024, 6, 3, 12, 0), 1) in rows
    assert (t(2024, 6, 5, 9, 0), 1) in rows
    assert (t(2024, 6, 9, 0, 0), 1) in rows  # still open
    assert sum(n for _, n in rows) == 5


def test_archives_stream_from_their_uris(spark, workdir):
    rows = table(spark, tables("sf0.01"), "application_archives").select("archive_uri", "content").collect()
    os.makedirs(f"{workdir}/archives")
    uris = []
    for i, r in enumerate(rows):
        uris.append((f"file:{workdir}/archives/{i:03}.tar.gz", bytes(r.content or b"")))
        with open(uris[-1][0][len("file:") :], "wb") as f:
            f.write(uris[-1][1])
    spark.createDataFrame(uris, "archive_uri string, content binary").write.parquet(f"{workdir}/whole")
    spark.createDataFrame([u[:1] for u in uris], "archive_uri string").write.parquet(f"{workdir}/listed")
    whole = jobs.archive_conversion(spark, f"{workdir}/whole", f"{workdir}/cp1", f"{workdir}/out1")
    listed = jobs.archive_conversion(spark, f"{workdir}/listed", f"{workdir}/cp2", f"{workdir}/out2", by_uri=True)
    assert listed.count() > 0
    assert_same(spark_rows(listed), spark_rows(whole))
