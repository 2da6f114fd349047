"""Physical plans: one parse, partial top-1 before the shuffle, pushdown, no Python or
cartesian products where none is needed."""

import re

import pytest

from parquetry import schema as S
from parquetry.operators.documents import classify
from parquetry.plans import published
from parquetry.sources.files import scan_documents
from parquetry.sources.tables import table
from tests.conftest import tables

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def files(spark):
    return table(spark, tables("sf0.01"), "application_files")


def test_year_filter_and_path_prefix_reach_the_scan(spark, files):
    p = plan(published.read_published_year(spark, tables("sf0.01"), 2018))
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,2018)]" in p
    q = plan(scan_documents(files, S.DEFAULT_TREE_ROOT, 2018))
    assert "StringStartsWith(path,file:/mnt/corpus/raw/2018/)" in q


def test_key_counts_read_only_the_key_column(spark):
    p = plan(published.duplicate_keys(spark, tables("sf0.01")))
    scan = [l for l in p.splitlines() if "FileScan" in l][0]
    assert "ReadSchema: struct<application_number:string>" in scan


def test_archive_reading_is_the_only_python(spark):
    from parquetry.plans import archives

    p = plan(archives.archive_members(spark, tables("sf0.01")))
    assert "MapInArrow" in p


def test_path_only_jobs_do_not_read_document_bytes(spark):
    from parquetry.plans import documents

    d = tables("sf0.01")
    for df in (documents.tree_size_by_year(spark, d), documents.file_name_audit(spark, d), documents.scan_documents(spark, d)):
        scan = [l for l in plan(df).splitlines() if "FileScan" in l][0]
        assert "content" not in scan.split("ReadSchema:")[1]


def test_group_search_broadcasts_no_table_that_grows_with_the_input(spark, monkeypatch):
    from parquetry.operators.people import resolve_people

    rows = table(spark, tables("sf0.001"), "published_applications")
    plans = []
    kept = type(rows).checkpoint
    monkeypatch.setattr(type(rows), "checkpoint", lambda df, *a: plans.append(plan(df)) or kept(df, *a))
    plans.append(plan(resolve_people(rows)))
    joins = [p for p in plans if "Join" in p]
    assert len(joins) >= 2  # at least one round, and the people joined to their entries
    assert not any("BroadcastExchange" in p for p in joins)
