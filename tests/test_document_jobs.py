"""Document jobs compared with brute-force Python answers over the same files."""

import json
import os
from collections import Counter

import pytest

from parquetry import schema as S
from parquetry.plans import documents
from tests.brute import Docs
from tests.conftest import tables
from tests.helpers import assert_same, norm, spark_rows

FOLDERS = [f for f in ("sf0.001", "sf0.01", "odd") if os.path.isdir(tables(f))]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request):
    d = tables(request.param)
    return d, Docs(d)


def test_parse_documents(spark, case):
    d, docs = case
    want = Counter((x["path"], x["parsed"], len(x["doc"]) if x["parsed"] else None) for x in docs.info.values())
    assert_same(spark_rows(documents.parse_documents(spark, d)), want)


def test_document_status(spark, case):
    d, docs = case
    assert_same(spark_rows(documents.document_status(spark, d)), docs.status_rows())


def test_filter_decisions(spark, case):
    d, docs = case
    want = Counter((x["path"], x["doc"]["decision"]) for x in docs.info.values() if x["status"] in (S.KEPT, S.MISTYPED))
    assert_same(spark_rows(documents.filter_decisions(spark, d)), want)


def test_type_check(spark, case):
    d, docs = case
    want = Counter(
        (x["path"], bool(x["bad"]), tuple(x["bad"])) for x in docs.info.values() if x["status"] in (S.KEPT, S.MISTYPED)
    )
    assert_same(spark_rows(documents.type_check(spark, d)), want)


def test_drop_text_fields(spark, case):
    d, docs = case
    names = set(S.INPUT_ONLY_FIELDS)
    want = Counter(
        (x["path"], len(names & set(x["doc"])), len(set(x["doc"]) - names)) for x in docs.info.values() if x["parsed"]
    )
    assert_same(spark_rows(documents.drop_text_fields(spark, d)), want)


def test_conform_records(spark, case):
    from tests.brute import record

    d, docs = case
    want = Counter(norm((x["path"], *record(x["doc"]))) for x in docs.kept())
    assert_same(spark_rows(documents.conform_records(spark, d)), want)


def test_field_discovery(spark, case):
    d, docs = case
    c = Counter(k for x in docs.info.values() if x["parsed"] for k in x["doc"])
    want = Counter((k, n, k in S.DECLARED_INPUT_FIELDS) for k, n in c.items())
    assert_same(spark_rows(documents.field_discovery(spark, d)), want)


def test_schema_drift_report(spark, case):
    d, docs = case
    c = Counter()
    for x in docs.info.values():
        if not x["parsed"]:
            continue
        for k in x["doc"]:
            if k not in S.DECLARED_INPUT_FIELDS:
                c[(k, "top")] += 1
        inv = x["doc"].get(S.INVENTOR_LIST_FIELD)
        names = set()
        if isinstance(inv, list):
            for e in inv:
                if isinstance(e, dict):
                    names |= {k for k in e if k not in S.INVENTOR_FIELDS}
        for k in names:
            c[(k, "inventor")] += 1
    low_top = {n.lower(): n for n in S.DECLARED_INPUT_FIELDS}
    low_inv = {n.lower(): n for n in S.INVENTOR_FIELDS}
    want = Counter(
        (k, lvl, n, (low_top if lvl == "top" else low_inv).get(k.lower())) for (k, lvl), n in c.items()
    )
    assert_same(spark_rows(documents.schema_drift_report(spark, d)), want)


def test_raw_decision_values_kinds(spark, case):
    from tests.brute import kind_of

    d, docs = case
    want = Counter()
    for x in docs.info.values():
        if x["parsed"]:
            v = x["doc"]
            k = kind_of(v.get("decision"), "decision" in v)
            text = {"string": v.get("decision"), "other": json.dumps(v.get("decision"), separators=(",", ":"))}
            want[(k, text.get(k))] += 1
    got = Counter()
    for r in documents.raw_decision_values(spark, d).collect():
        got[(r.kind, r.decision)] += r.n_docs
    assert_same(got, want)


def test_conversion_funnel(spark, case):
    d, docs = case
    got = spark_rows(documents.conversion_funnel(spark, d))
    assert_same(got, Counter([docs.funnel()]))
    (row,) = got
    scanned, mal, fil, mis, kept, fo, nk, dup, written = row
    assert scanned == kept + fo and kept == written + dup


def test_funnel_by_year(spark, case):
    d, docs = case
    assert_same(spark_rows(documents.funnel_by_year(spark, d)), docs.funnel_by_year())


def test_skipped_duplicates(spark, case):
    d, docs = case
    winners = {}
    for x in docs.kept():
        if x["key"] is not None and (x["key"] not in winners or x["path"] < winners[x["key"]]):
            winners[x["key"]] = x["path"]
    want = Counter(
        (x["path"], x["key"], winners[x["key"]]) for x in docs.kept() if x["key"] is not None and x["path"] != winners[x["key"]]
    )
    got = spark_rows(documents.skipped_duplicates(spark, d))
    assert_same(got, want)
    assert sum(got.values()) == docs.funnel()[7]


def test_quarantine(spark, case):
    d, docs = case
    want = Counter()
    for x in docs.info.values():
        st = x["status"]
        if st == S.KEPT:
            continue
        if st == S.MALFORMED:
            try:
                x["content"].decode("utf-8")
                reason = "not_one_object"
            except UnicodeDecodeError:
                reason = "invalid_utf8"
        elif st == S.FILTERED:
            v = x["doc"]
            dec = v.get("decision")
            reason = "no_decision" if dec is None else ("decision_not_string" if not isinstance(dec, str) else "decision_not_allowed")
        else:
            reason = "wrong_type"
        want[(x["path"], st, reason, tuple(x["bad"]) if st == S.MISTYPED else None, x["content"])] += 1
    assert_same(spark_rows(documents.quarantine_rejected_documents(spark, d)), want)


def test_key_audits(spark, case):
    from tests.brute import record

    d, docs = case
    kept = [x for x in docs.kept() if x["key"] is not None]
    by = {}
    for x in kept:
        by.setdefault(x["key"], []).append(x)
    conflicts = Counter()
    across = Counter()
    versions = Counter()
    for k, xs in by.items():
        acc = sum(1 for x in xs if x["decision"] == "ACCEPTED")
        rej = sum(1 for x in xs if x["decision"] == "REJECTED")
        if acc and rej:
            conflicts[(k, acc, rej, min(xs, key=lambda x: x["path"])["decision"])] += 1
        years = sorted({x["year"] for x in xs})
        if len(years) >= 2:
            across[(k, tuple(years), len(xs))] += 1
        if len(xs) >= 2:
            versions[(k, len(xs), len({norm(record(x["doc"])) for x in xs}), len(years))] += 1
    assert_same(spark_rows(documents.decision_conflicts(spark, d)), conflicts)
    assert_same(spark_rows(documents.keys_across_years(spark, d)), across)
    assert_same(spark_rows(documents.conflicting_versions(spark, d)), versions)


def test_key_hygiene(spark, case):
    d, docs = case
    want = Counter()
    for x in docs.kept():
        k = x["key"]
        if k is None:
            issue = "missing"
        elif k == "":
            issue = "empty"
        elif k.strip() != k:
            issue = "padded"
        elif not all("0" <= ch <= "9" for ch in k):
            issue = "non_digit"
        else:
            continue
        want[(x["path"], k, issue)] += 1
    assert_same(spark_rows(documents.key_hygiene(spark, d)), want)


def test_long_text_fields(spark, case):
    from tests.brute import record

    d, docs = case
    threshold = 20_000
    want = Counter()
    for x in docs.kept():
        rec = dict(zip(S.RECORD_FIELDS, record(x["doc"])))
        for n in S.STRING_FIELDS:
            if rec[n] is not None and len(rec[n]) >= threshold:
                want[(x["path"], n, len(rec[n]))] += 1
    assert_same(spark_rows(documents.long_text_fields(spark, d, threshold=threshold)), want)


def test_quarantine_reason_counts(spark, case):
    d, docs = case
    rows = spark_rows(documents.quarantine_rejected_documents(spark, d))
    want = Counter()
    for (path, status, reason, _bad, content), n in rows.items():
        y = docs.info[path]["year"]
        want[(y, status, reason)] += n
    got = {}
    for r in documents.quarantine_reason_counts(spark, d).collect():
        got[(r.year, r.status, r.reason)] = r.n_files
        files = [x for x in docs.info.values() if x["year"] == r.year and x["status"] == r.status]
        assert r.bytes <= sum(len(x["content"]) for x in files)
    assert got == dict(want)
