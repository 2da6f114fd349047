"""Brute-force reference answers for the document jobs, computed row by row in Python.

Independent of Spark: strict ``json`` parsing, plain dicts and sorting.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from parquetry import schema as S

ROOT = S.DEFAULT_TREE_ROOT


def _no_constants(x):
    raise ValueError(f"not JSON: {x}")


def parse(content: bytes):
    """(parsed, object or None) under RFC 8259 with the last repeated member winning."""
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return False, None
    try:
        v = json.loads(text, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return False, None
    return (True, v) if isinstance(v, dict) else (False, None)


def bad_fields(v: dict) -> list[str]:
    out = []
    for n in S.RECORD_FIELDS:
        x = v.get(n)
        if x is None:
            continue
        if n in S.STRING_LIST_FIELDS:
            ok = isinstance(x, list) and all(e is None or isinstance(e, str) for e in x)
        elif n == S.INVENTOR_LIST_FIELD:
            ok = isinstance(x, list) and all(
                e is None or (isinstance(e, dict) and all(e.get(k) is None or isinstance(e.get(k), str) for k in S.INVENTOR_FIELDS))
                for e in x
            )
        else:
            ok = isinstance(x, str)
        if not ok:
            out.append(n)
    return sorted(out)


def record(v: dict) -> tuple:
    out = []
    for n in S.RECORD_FIELDS:
        x = v.get(n)
        if n == S.INVENTOR_LIST_FIELD and x is not None:
            x = [None if e is None else {k: e.get(k) for k in S.INVENTOR_FIELDS} for e in x]
        out.append(x)
    return tuple(out)


def year_of(path: str, root: str = ROOT):
    rel = path[len(root):]
    return rel.split("/", 1)[0] if "/" in rel else None


class Docs:
    """All per-file facts of one table of document files."""

    def __init__(self, folder: str, root: str = ROOT, year=None):
        rows = pq.read_table(f"{folder}/application_files.parquet", columns=["path", "length", "content"]).to_pylist()
        prefix = root if year is None else f"{root}{year}/"
        self.files = [r for r in rows if r["path"].startswith(prefix) and r["path"].endswith(".json")]
        self.info = {}
        for r in self.files:
            ok, v = parse(r["content"])
            d = {"path": r["path"], "year": year_of(r["path"], root), "parsed": ok, "doc": v, "content": r["content"]}
            if not ok:
                d["status"] = S.MALFORMED
            else:
                dec = v.get("decision")
                if not (isinstance(dec, str) and dec in S.ALLOWED_DECISIONS):
                    d["status"] = S.FILTERED
                else:
                    d["bad"] = bad_fields(v)
                    d["status"] = S.MISTYPED if d["bad"] else S.KEPT
            kept = d["status"] == S.KEPT
            d["key"] = v.get(S.KEY) if kept else None
            d["decision"] = v.get("decision") if kept else None
            self.info[r["path"]] = d

    def kept(self):
        return [d for d in self.info.values() if d["status"] == S.KEPT]

    def status_rows(self):
        return Counter((d["path"], d["status"], d["key"], d["decision"]) for d in self.info.values())

    def winners(self, within_year=False):
        """Paths of kept records that survive deduplication (null keys all survive)."""
        best = {}
        out = []
        for d in self.kept():
            if d["key"] is None:
                out.append(d["path"])
                continue
            g = (d["year"], d["key"]) if within_year else d["key"]
            if g not in best or d["path"] < best[g]:
                best[g] = d["path"]
        return out + list(best.values())

    def funnel(self, docs=None, within_year=False):
        docs = list(self.info.values()) if docs is None else docs
        c = Counter(d["status"] for d in docs)
        kept = [d for d in docs if d["status"] == S.KEPT]
        keyed = [d for d in kept if d["key"] is not None]
        dups = len(keyed) - len({d["key"] for d in keyed})
        fo = c[S.MALFORMED] + c[S.FILTERED] + c[S.MISTYPED]
        return (len(docs), c[S.MALFORMED], c[S.FILTERED], c[S.MISTYPED], c[S.KEPT], fo,
                len(kept) - len(keyed), dups, c[S.KEPT] - dups)

    def funnel_by_year(self):
        by = defaultdict(list)
        for d in self.info.values():
            if d["year"] is not None:
                by[d["year"]].append(d)
        return Counter((y, *self.funnel(ds)) for y, ds in by.items())


def kind_of(x, present: bool) -> str:
    if not present:
        return "absent"
    if x is None:
        return "null"
    return "string" if isinstance(x, str) else "other"
