"""Conversions: written rows, layout, laws of the funnel, and write behaviour."""

import glob
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from parquetry import schema as S
from tests.brute import Docs, record
from tests.conftest import tables
from tests.helpers import norm

FOLDERS = [f for f in ("sf0.001", "sf0.01", "odd") if os.path.isdir(tables(f))]
YEAR = 2018


@pytest.fixture(scope="module", params=FOLDERS)
def case(request):
    d = tables(request.param)
    return d, Docs(d, year=YEAR), Docs(d)


def _records(docs, paths):
    return Counter(norm(record(docs.info[p]["doc"])) for p in paths)


def test_merge_refuses_to_replace_a_newer_version(spark, workdir, monkeypatch):
    from parquetry.sinks import versions

    rows = spark.createDataFrame([("a", 2018)], f"{S.KEY} string, year int")
    versions.publish_by_year(rows, workdir)
    write = versions._write_years

    def write_while_another_publishes(df, base):
        monkeypatch.setattr(versions, "_write_years", write)
        versions.publish_by_year(rows.union(spark.createDataFrame([("b", 2017)], rows.schema)), workdir)
        return write(df, base)

    monkeypatch.setattr(versions, "_write_years", write_while_another_publishes)
    with pytest.raises(RuntimeError, match="newer version"):
        versions.merge_by_key(spark, workdir, rows)
    assert versions.read_current(spark, workdir).count() == 2
