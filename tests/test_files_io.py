"""Round trips through real files: a document tree read with Spark's file source, and publishing."""

import json
import os

import pytest
from parquetry.sinks.parquet import publish, write_dataset


def write_tree(root, docs):
    for rel, data in docs.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)


def doc(key, decision, **extra):
    # Made-up application documents.
    return json.dumps({"application_number": key, "decision": decision, "claims": "c", **extra}).encode()


def test_publish_copies_top_level_parts_only(spark, workdir):
    src = os.path.join(workdir, "2018.parquet")
    df = spark.range(10).selectExpr("cast(id as string) AS application_number")
    write_dataset(df, src)
    os.makedirs(os.path.join(src, "backup"))
    with open(os.path.join(src, "notes.txt"), "w") as f:
        f.write("x")
    n = publish(spark, "file:" + src, "file:" + os.path.join(workdir, "bucket", "p", "2018.parquet"))
    assert n == 10
    empty = os.path.join(workdir, "empty")
    os.makedirs(empty)
    with pytest.raises(ValueError):
        publish(spark, "file:" + empty, "file:" + os.path.join(workdir, "bucket", "q"))


def test_versions_switch_whole(spark, workdir):
    from parquetry.sinks.versions import publish_by_year, read_current

    base = "file:" + os.path.join(workdir, "published")
    publish_by_year(spark.range(3).selectExpr("id", "2016 AS year"), base)
    assert read_current(spark, base).count() == 3
    publish_by_year(spark.range(5).selectExpr("id", "2017 AS year"), base)
    assert read_current(spark, base).count() == 5


def test_archives_streamed_from_storage_match_in_memory_reading(spark, workdir):
    from parquetry.sources.archives import archive_members, archive_members_from_uris, read_archive_files, read_archive_manifest
    from tests.helpers import spark_rows
    from tests.test_archives import make_tar

    folder = os.path.join(workdir, "archives", "2018")
    os.makedirs(folder)
    good = make_tar([("2018/", None), ("2018/a.json", doc("1", "ACCEPTED")), ("2018/../x/n.json", b"{}"), ("2018/t.txt", b"t")])
    for name, data in [("a.tar.gz", good), ("b.tar.gz", good[: len(good) // 2]), ("c.tar.gz", b"plain text")]:
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)
    root = "file:" + os.path.join(workdir, "archives")
    streamed = archive_members_from_uris(read_archive_manifest(spark, root))
    in_memory = archive_members(read_archive_files(spark, root))
    strip = lambda df: df.selectExpr("archive_uri", "path", "content", "is_document", "error IS NOT NULL AS failed")
    assert spark_rows(strip(streamed)) == spark_rows(strip(in_memory))
    assert streamed.where("error IS NOT NULL").count() == 2


def test_check_and_inspect_a_written_dataset(spark, workdir):
    from parquetry.plans.inspect import check_dataset, inspect_path

    # Made-up records with one repeated key.
    rows = [("1", "ACCEPTED"), ("1", "REJECTED"), ("2", None), (None, "ACCEPTED")]
    df = spark.createDataFrame(rows, "application_number string, decision string").repartition(2)
    uri = "file:" + os.path.join(workdir, "2018.parquet")
    write_dataset(df, uri)
    c = check_dataset(spark, uri)
    inv = c.files.first()
    parts = sorted(f for f in os.listdir(uri[5:]) if f.endswith(".parquet"))
    assert inv.n_parts <= len(parts) and inv.first_parts == sorted(inv.first_parts)[:5]
    assert c.shape.first().asDict() == {"n_rows": 4, "n_columns": 2}
    s = inspect_path(spark, uri).summary.first()
    assert (s.accepted, s.rejected, s.null_decisions, s.duplicate_keys, s.duplicate_rows) == (2, 1, 1, 1, 2)


def test_single_file_write_caps_row_groups(spark, workdir):
    import glob

    import pyarrow.parquet as pq

    out = os.path.join(workdir, "one")
    write_dataset(spark.range(250).selectExpr("cast(id as string) AS s").repartition(3), out, single_file=True, row_group_rows=100)
    files = glob.glob(os.path.join(out, "*.parquet"))
    assert len(files) == 1
    meta = pq.ParquetFile(files[0]).metadata
    assert meta.num_rows == 250 and meta.num_row_groups == 3
    assert all(meta.row_group(i).num_rows <= 100 for i in range(3))
    assert meta.row_group(0).column(0).compression == "SNAPPY"


def test_write_once_is_idempotent(spark, workdir):
    from parquetry.sinks.parquet import write_once

    target = "file:" + os.path.join(workdir, "batch=0")
    assert write_once(spark.range(3), target) is True
    assert write_once(spark.range(7), target) is False
    assert spark.read.parquet(target).count() == 3
    assert spark.read.parquet("file:" + workdir).count() == 3


def test_merges_rewrite_only_touched_years(spark, workdir):
    from parquetry.sinks.versions import current_manifest, merge_by_key, publish_by_year, read_current
    from tests.helpers import spark_rows

    base = "file:" + os.path.join(workdir, "published")
    # Made-up published rows over three years; key 2 appears in 2016 and 2017.
    rows = [("1", "A", 2016), ("2", "A", 2016), ("2", "B", 2017), ("3", "A", 2018), (None, "N", 2018)]
    schema = "application_number string, decision string, year int"
    publish_by_year(spark.createDataFrame(rows, schema), base)
    first = current_manifest(spark, base)
    new = spark.createDataFrame([("2", "C", 2018), (None, "M", 2018)], schema)
    merge_by_key(spark, base, new)
    second = current_manifest(spark, base)
    # 2016 and 2018 are rewritten; 2017 held only the replaced row and now has none.
    assert second[2016] != first[2016] and second[2018] != first[2018] and 2017 not in second
    got = spark_rows(read_current(spark, base))
    assert got == spark_rows(spark.createDataFrame([("1", "A", 2016), ("3", "A", 2018), (None, "N", 2018), ("2", "C", 2018), (None, "M", 2018)], schema))
    only_2019 = spark.createDataFrame([("9", "X", 2019)], schema)
    merge_by_key(spark, base, only_2019)
    third = current_manifest(spark, base)
    assert {y: third[y] for y in (2016, 2018)} == {y: second[y] for y in (2016, 2018)} and 2019 in third
    assert read_current(spark, base).count() == 6


def test_merging_twice_changes_nothing_more(spark, workdir):
    from parquetry.sinks.versions import merge_by_key, publish_by_year, read_current
    from tests.helpers import spark_rows

    base = "file:" + os.path.join(workdir, "published")
    schema = "application_number string, decision string, year int"
    publish_by_year(spark.createDataFrame([("1", "A", 2016), ("1", "A", 2016), ("2", "B", 2017)], schema), base)
    new = spark.createDataFrame([("1", "C", 2018)], schema)
    merge_by_key(spark, base, new)
    once = spark_rows(read_current(spark, base))
    merge_by_key(spark, base, new)
    assert spark_rows(read_current(spark, base)) == once
