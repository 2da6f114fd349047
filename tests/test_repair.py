"""Repair of rejected documents and raw decision values, on the tables and on made-up documents."""

import os

import pytest

from parquetry import schema as S
from parquetry.operators.documents import classify, parse_documents, raw_decision_values
from parquetry.operators.repair import recovered
from parquetry.plans import documents
from tests.brute import Docs, bad_fields, parse
from tests.conftest import tables

FOLDERS = [f for f in ("sf0.001", "sf0.01", "odd") if os.path.isdir(tables(f))]
GOOD = '"decision": "ACCEPTED"'
DEEP = "[" * 1100 + "]" * 1100

# Made-up documents with faults: content, repairs, and record fields to expect; None where the file stays rejected.
CASES = [
    (b"\xef\xbb\xbf{%s}", ["bom"], {"decision": "ACCEPTED"}),
    (b"\xef\xbb\xbf\xef\xbb\xbf{%s}", None, None),
    (b'{%s, "title": "a\xff\xe2\x82b"}', ["bytes"], {"title": "a���b"}),
    (b'{%s, "title": 1.50, "patent_number": 1e2, "summary": true}', ["scalar"], {"title": "1.50", "patent_number": "1e2", "summary": "true"}),
    (b'{%s, "cpc_labels": "A01B", "ipcr_labels": [7, null]}', ["list", "scalar"], {"cpc_labels": ["A01B"], "ipcr_labels": ["7", None]}),
    (b'{%s, "inventor_list": [{"inventor_city": 12345678901234567890, "zip": 5}, null]}', ["scalar"], {"inventor_list": [("12345678901234567890", None, None, None, None), None]}),
    (b'\xef\xbb\xbf{%s, "title": 1, "abstract": "\\ud83d\\ude00\xff"}', ["bom", "bytes", "scalar"], {"title": "1", "abstract": "\U0001f600�"}),
    (b'{%s, "title": 2, "x": ' + DEEP.encode() + b"}", ["scalar"], {"title": "2"}),
    (b'{%s, "cpc_labels": 5}', None, None),
    (b'{%s, "title": ["a"]}', None, None),
    (b'{%s, "title": 1} tail', None, None),
    (b'{%s, "title": NaN}', None, None),
    (b'{"decision": 1, "title": 2}', None, None),
    (b"\xef\xbb\xbf{\"decision\": \"PENDING\"}", None, None),
    (b'{%s, "title": "fine"}', None, None),
    (b"", None, None),
]


def test_recovered_documents(spark):
    rows = [(f"p{i}", bytearray(c.replace(b"%s", GOOD.encode()))) for i, (c, _, _) in enumerate(CASES)]
    got = {r.path: r for r in recovered(classify(spark.createDataFrame(rows, "path string, content binary"))).collect()}
    assert set(got) == {f"p{i}" for i, (_, repairs, _) in enumerate(CASES) if repairs}
    for i, (_, repairs, fields) in enumerate(CASES):
        if repairs:
            row = got[f"p{i}"].asDict(recursive=False)
            assert row["repairs"] == repairs
            for name, value in fields.items():
                found = [tuple(e) if isinstance(e, tuple) else e for e in row[name]] if isinstance(row[name], list) else row[name]
                assert found == value


@pytest.mark.parametrize("folder", FOLDERS)
def test_recovered_files_were_rejected(spark, folder):
    info = Docs(tables(folder)).info
    rows = documents.recover_rejected_documents(spark, tables(folder)).select("path", "repairs", "decision").collect()
    assert rows and all(info[r.path]["status"] in ("malformed", "mistyped") and r.repairs and r.decision for r in rows)
    found = {r.path: r.repairs for r in rows}
    for path, x in info.items():  # files whose only fault is the mark
        if x["content"][:3] == b"\xef\xbb\xbf":
            parsed, doc = parse(x["content"][3:])
            if parsed and doc.get("decision") in S.ALLOWED_DECISIONS and not bad_fields(doc):
                assert found[path] == ["bom"]


def test_raw_decisions_keep_numbers_as_written(spark):
    # Made-up documents.
    texts = ["1e2", "1.50", "true", '{"a": 1.0}', '"x"', "null", "-0"]
    rows = [(str(i), bytearray(f'{{"decision": {t}, "deep": {DEEP}}}'.encode())) for i, t in enumerate(texts)]
    got = {(r.kind, r.decision) for r in raw_decision_values(parse_documents(spark.createDataFrame(rows, "path string, content binary"))).collect()}
    assert got == {("other", "1e2"), ("other", "1.50"), ("other", "true"), ("other", '{"a":1.0}'), ("string", "x"), ("null", None), ("other", "-0")}
