"""Status of hand-made document files covering each odd format a tree may hold.

All documents here are made up for the test.
"""

import datetime

import pytest

from parquetry.operators.documents import classify, conform, parse_documents
from parquetry.operators.records import cpc_label_counts
from parquetry.sources.files import scan_documents

ROOT = "file:/t/"
OK = '"application_number":"1","decision":"ACCEPTED"'

CASES = [
    ("one_line", "{" + OK + "}", "kept"),
    ("pretty", "{\n  " + OK.replace(",", ",\n  ") + "\n}\n", "kept"),
    ("title_null", "{" + OK + ',"title":null}', "kept"),
    ("title_other_case", "{" + OK + ',"Title":"T"}', "kept"),
    ("claims_number", "{" + OK + ',"claims":5}', "kept"),
    ("empty_lists", "{" + OK + ',"cpc_labels":[],"inventor_list":[]}', "kept"),
    ("null_element", "{" + OK + ',"cpc_labels":["A",null]}', "kept"),
    ("inventor_extra", "{" + OK + ',"inventor_list":[{"inventor_city":"X","zip":1},null]}', "kept"),
    ("decision_twice", '{"application_number":"1","decision":"PENDING","decision":"ACCEPTED"}', "kept"),
    ("decision_number", '{"decision":1}', "filtered"),
    ("decision_lower", '{"decision":"accepted"}', "filtered"),
    ("decision_padded", '{"decision":" ACCEPTED"}', "filtered"),
    ("decision_cont", '{"decision":"CONT-ACCEPTED"}', "filtered"),
    ("decision_empty", '{"decision":""}', "filtered"),
    ("decision_absent", '{"title":"x"}', "filtered"),
    ("title_number", "{" + OK + ',"title":12.50}', "mistyped"),
    ("title_object", "{" + OK + ',"title":{"a":1}}', "mistyped"),
    ("cpc_string", "{" + OK + ',"cpc_labels":"A"}', "mistyped"),
    ("cpc_numbers", "{" + OK + ',"cpc_labels":[1,null]}', "mistyped"),
    ("inventors_string", "{" + OK + ',"inventor_list":"x"}', "mistyped"),
    ("inventor_city_number", "{" + OK + ',"inventor_list":[{"inventor_city":1}]}', "mistyped"),
    ("key_number", '{"application_number":1,"decision":"ACCEPTED"}', "mistyped"),
    ("truncated", "{" + OK, "malformed"),
    ("whitespace", "   \n ", "malformed"),
    ("empty", "", "malformed"),
    ("null", "null", "malformed"),
    ("array", "[{" + OK + "},{" + OK + "}]", "malformed"),
    ("trailing_text", "{" + OK + "} junk", "malformed"),
    ("trailing_bracket", "{" + OK + "}] junk", "malformed"),
    ("two_objects_comma", "{" + OK + "},{" + OK + "}", "malformed"),
    ("two_objects_newline", "{" + OK + "}\n{" + OK + "}", "malformed"),
    ("single_quotes", "{'decision':'ACCEPTED'}", "malformed"),
    ("nan", "{" + OK + ',"title":NaN}', "malformed"),
    ("bom", "﻿{" + OK + "}", "malformed"),
    ("long_string", "{" + OK + ',"full_description":"' + "x" * 3_000_000 + '"}', "kept"),
    ("very_long_string", "{" + OK + ',"full_description":"' + "y" * 21_000_000 + '"}', "kept"),
]


@pytest.fixture(scope="module")
def statuses(spark):
    from parquetry.session import apply_required_conf

    apply_required_conf(spark)
    ts = datetime.datetime(2024, 1, 1)
    rows = [(f"{ROOT}2018/{n}.json", ts, len(c.encode()), c.encode("utf-8")) for n, c, _ in CASES]
    rows.append((f"{ROOT}2018/bad_utf8.json", ts, 10, b'{"a":"\xff"}'))
    rows.append((f"{ROOT}2018/UP.JSON", ts, 2, b"{}"))
    df = spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")
    c = classify(scan_documents(df, ROOT))
    got = {r.path.rsplit("/", 1)[1][: -len(".json")]: r for r in c.select("path", "status", "application_number").collect()}
    return got, c


@pytest.mark.parametrize("name,content,expected", CASES, ids=[c[0] for c in CASES])
def test_status(statuses, name, content, expected):
    got, _ = statuses
    assert got[name].status == expected


def test_invalid_utf8_is_malformed_and_upper_case_name_not_scanned(statuses):
    got, _ = statuses
    assert got["bad_utf8"].status == "malformed"
    assert "UP" not in got and "UP.J" not in got


def test_conformed_values(statuses):
    _, c = statuses
    recs = {r.path.rsplit("/", 1)[1]: r for r in conform(c).collect()}
    assert recs["title_other_case.json"].title is None
    assert recs["empty_lists.json"].cpc_labels == [] and recs["empty_lists.json"].inventor_list == []
    assert recs["null_element.json"].cpc_labels == ["A", None]
    inv = recs["inventor_extra.json"].inventor_list
    assert inv[0].asDict() == {"inventor_city": "X", "inventor_country": None, "inventor_name_first": None,
                               "inventor_name_last": None, "inventor_state": None}
    assert inv[1] is None
    assert recs["decision_twice.json"].decision == "ACCEPTED"
    assert len(recs["long_string.json"].full_description) == 3_000_000
    assert len(recs["very_long_string.json"].full_description) == 21_000_000


def test_root_with_or_without_trailing_slash(spark):
    from pyspark.sql import functions as F

    rows = [("file:/t/2018/a.json", 2, b"{}"), ("file:/t/2019/sub/b.json", 2, b"{}")]
    df = spark.createDataFrame(rows, "path string, length bigint, content binary").withColumn(
        "modification_time", F.current_timestamp()
    )
    with_slash = {r.path: r.year for r in scan_documents(df, "file:/t/").collect()}
    without = {r.path: r.year for r in scan_documents(df, "file:/t").collect()}
    assert with_slash == without == {"file:/t/2018/a.json": "2018", "file:/t/2019/sub/b.json": "2019"}


def test_long_and_deep_documents_parse_without_session_settings(spark):
    # Made-up documents beyond the usual limits of JSON parsers.
    texts = ['{"a": "' + "x" * 21_000_000 + '"}', '{"a": ' + "[" * 1100 + "]" * 1100 + "}", '{"a": ' + "1" * 1200 + "}"]
    df = spark.createDataFrame([(f"{i}", bytearray(t.encode())) for i, t in enumerate(texts)], "path string, content binary")
    assert [r.parsed for r in parse_documents(df).select("parsed").collect()] == [True] * 3


def test_a_main_label_counts_without_its_row_listing_it(spark):
    df = spark.createDataFrame([("1", "A", ["B"]), ("2", "B", ["A", "B"])], "application_number string, main_cpc_label string, cpc_labels array<string>")
    assert {tuple(r) for r in cpc_label_counts(df).collect()} == {("A", 1, 1, 1), ("B", 2, 1, 2)}
