"""Operators over scanned document files: parse, classify, check and conform.

Every scanned file keeps a row and gets a status, assigned in this order:
``malformed`` (not exactly one JSON object), ``filtered`` (decision not allowed),
``mistyped`` (a declared member has the wrong JSON type), otherwise ``kept``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parquetry import schema as S
from parquetry.functions import documents as J
from parquetry.functions.rawjson import member_text
from parquetry.session import apply_required_conf


def computed_once(df: DataFrame, **columns: Column | str) -> DataFrame:
    """Add ``columns`` (Columns or SQL text), each evaluated once per row.

    The values come out of a generator over a one-element array. The optimizer does
    not inline a generator's output into the filters and projections above it, so a
    costly expression is not copied into every place that reads its result.
    """
    if all(isinstance(c, str) for c in columns.values()):
        fields = ", ".join(f"{c} AS {J.q(n)}" for n, c in columns.items())
        return df.selectExpr("*", f"inline(array(struct({fields})))")
    structs = [(F.expr(c) if isinstance(c, str) else c).alias(n) for n, c in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*structs))))


def parse_documents(scanned: DataFrame, content: str = "content") -> DataFrame:
    """Add ``parsed`` (exactly one JSON object) and ``doc`` (the object as a variant).

    The parse runs once per row, and the later checks read its result as a column.
    Applies the session settings the parse depends on (last repeated member wins;
    strings of any length).
    """
    apply_required_conf(scanned.sparkSession)
    s = computed_once(scanned, __parts=J.wrapped_parts_sql(J.q(content)))
    ok = J.one_object_sql(J.q(content), "__parts")
    s = computed_once(s, parsed=ok, doc=f"IF({ok}, get(__parts, 0), NULL)")
    return s.drop("__parts")


def parse_report(parsed: DataFrame) -> DataFrame:
    """Per file: path, parsed, and the number of distinct top-level members of a parsed object."""
    return parsed.selectExpr(
        "path", "parsed", f"CAST(IF(parsed, size({J.member_names_sql('doc')}), NULL) AS INT) AS n_members"
    )


def assign_status(parsed: DataFrame, allowed: Sequence[str] = S.ALLOWED_DECISIONS) -> DataFrame:
    """Add ``status``, ``bad_fields``, and for kept rows ``application_number`` and ``decision``.

    The declared members are read from the object in one pass; each member's type
    check is then its own column, so each compiles to a small method (one expression
    over all 24 members would exceed the size Spark compiles and run interpreted).
    """
    names = sorted(S.RECORD_FIELDS)
    m = computed_once(parsed, __m=J.members_struct_sql("doc"))
    ok_col = {n: J.q(f"__ok_{n}") for n in names}
    checks = m.selectExpr(
        "*",
        f"{J.allowed_sql('__m.decision', tuple(allowed))} AS __decision_ok",
        *[f"{J.type_ok_sql('__m.' + J.q(n), n)} AS {ok_col[n]}" for n in names],
    )
    bad = J.bad_fields_sql(ok_col)
    status = (
        f"CASE WHEN NOT parsed THEN '{S.MALFORMED}' WHEN NOT __decision_ok THEN '{S.FILTERED}'"
        f" WHEN size({bad}) > 0 THEN '{S.MISTYPED}' ELSE '{S.KEPT}' END"
    )
    checked = computed_once(checks, status=status, bad_fields=f"IF(parsed AND __decision_ok, {bad}, NULL)")
    kept = f"status = '{S.KEPT}'"
    keyed = computed_once(
        checked,
        **{
            S.KEY: f"IF({kept}, {J.string_value_sql('__m.' + J.q(S.KEY))}, NULL)",
            "decision": f"IF({kept}, {J.string_value_sql('__m.decision')}, NULL)",
        },
    )
    return keyed.drop("__m", "__decision_ok", *[f"__ok_{n}" for n in names])


def classify(scanned: DataFrame, allowed: Sequence[str] = S.ALLOWED_DECISIONS) -> DataFrame:
    """Parse and assign a status to every scanned file."""
    return assign_status(parse_documents(scanned), allowed)


def filter_decisions(parsed: DataFrame, allowed: Sequence[str] = S.ALLOWED_DECISIONS) -> DataFrame:
    """Parsed documents whose ``decision`` is a string equal to an allowed value: path, decision."""
    return parsed.where(F.col("parsed") & J.decision_allowed("doc", tuple(allowed))).select(
        "path", J.string_member("doc", "decision").alias("decision")
    )


def type_check(parsed: DataFrame, allowed: Sequence[str] = S.ALLOWED_DECISIONS) -> DataFrame:
    """For documents passing the decision rule: path, mistyped, bad_fields (sorted names)."""
    passed = parsed.where(F.col("parsed") & J.decision_allowed("doc", tuple(allowed)))
    checked = passed.select("path", J.bad_fields("doc").alias("bad_fields"))
    return checked.select("path", (F.size("bad_fields") > 0).alias("mistyped"), "bad_fields")


def drop_text_fields(parsed: DataFrame, names: Sequence[str] = S.INPUT_ONLY_FIELDS) -> DataFrame:
    """Per parsed document: how many of ``names`` it holds at top level, and how many members remain."""
    keys = J.member_names("doc")
    drop = F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")
    return parsed.where("parsed").select(
        "path",
        F.size(F.array_intersect(keys, drop)).cast("int").alias("dropped"),
        F.size(F.array_except(keys, drop)).cast("int").alias("remaining"),
    )


def conform(
    classified: DataFrame, keep: Sequence[str] = ("path",), statuses: Sequence[str] = (S.KEPT,)
) -> DataFrame:
    """Records of the given statuses in the fixed 24-column layout, after the ``keep`` columns.

    Undeclared members, ``claims`` and ``background`` included, are discarded.
    """
    rows = classified.where(F.col("status").isin(list(statuses)))
    return rows.select(*keep, J.conformed_record("doc").alias("r")).select(*keep, "r.*")


def field_discovery(parsed: DataFrame) -> DataFrame:
    """Per top-level member name over all parsed documents: documents holding it, and whether declared."""
    names = parsed.where("parsed").select(F.explode(J.member_names("doc")).alias("field"))
    declared = F.col("field").isin(list(S.DECLARED_INPUT_FIELDS))
    return names.groupBy("field").agg(F.count("*").alias("n_docs")).select("field", "n_docs", declared.alias("declared"))


def _case_map(names: Sequence[str]) -> Column:
    pairs = []
    for n in names:
        pairs += [F.lit(n.lower()), F.lit(n)]
    return F.create_map(*pairs)


def schema_drift_report(parsed: DataFrame) -> DataFrame:
    """Members outside the declared layout, at top level and inside inventors, with case variants."""
    inventors = f"try_variant_get({J.member_sql('doc', S.INVENTOR_LIST_FIELD)}, '$', 'array<variant>')"
    inventor_keys = F.expr(
        f"array_distinct(flatten(transform(coalesce({inventors}, array()),"
        f" e -> coalesce({J.member_names_sql('e')}, array()))))"
    )

    def undeclared(names: Column, declared: Sequence[str], level: str) -> Column:
        others = F.array_except(names, F.array(*map(F.lit, declared)))
        return F.transform(others, lambda f: F.struct(f.alias("field"), F.lit(level).alias("level")))

    top = undeclared(J.member_names("doc"), S.DECLARED_INPUT_FIELDS, "top")
    found = F.concat(top, undeclared(inventor_keys, S.INVENTOR_FIELDS, "inventor"))
    counted = parsed.where("parsed").select(F.inline(found)).groupBy("field", "level").agg(F.count("*").alias("n_docs"))
    lower = F.lower(F.col("field"))
    case_of = F.when(
        F.col("level") == "top", F.element_at(_case_map(S.DECLARED_INPUT_FIELDS), lower)
    ).otherwise(F.element_at(_case_map(S.INVENTOR_FIELDS), lower))
    return counted.select("field", "level", "n_docs", case_of.alias("case_of"))


def raw_decision_values(parsed: DataFrame) -> DataFrame:
    """Every raw ``decision`` value among parsed documents with its JSON kind and document count.

    Only documents whose decision is neither text nor missing send their content to Python, to
    show numbers as the file writes them.
    """
    value = J.member_sql("doc", "decision")
    kind0 = J.json_kind(value)
    kind = F.when(kind0.isin("absent", "null", "string"), kind0).otherwise(F.lit("other"))
    text = (
        F.when(kind == "string", F.expr(f"try_variant_get({value}, '$', 'string')"))
        .when(kind == "other", F.coalesce("written", F.to_json(F.expr(value))))
    )
    written = member_text(F.when(kind == "other", F.col("content")), "decision")
    return (
        parsed.where("parsed")
        .withColumn("written", written)
        .select(kind.alias("kind"), text.alias("decision"))
        .groupBy("kind", "decision")
        .agg(F.count("*").alias("n_docs"))
    )


def quarantine(classified: DataFrame) -> DataFrame:
    """Every file that is not kept: path, status, reason, bad_fields, content (original bytes)."""
    dec_kind = J.json_kind(J.member_sql("doc", "decision"))
    text = F.col("content").cast("string")
    reason = (
        F.when(
            F.col("status") == S.MALFORMED,
            F.when(F.coalesce(F.is_valid_utf8(text), F.lit(False)), F.lit("not_one_object")).otherwise(
                F.lit("invalid_utf8")
            ),
        )
        .when(
            F.col("status") == S.FILTERED,
            F.when(dec_kind.isin("absent", "null"), F.lit("no_decision"))
            .when(dec_kind != "string", F.lit("decision_not_string"))
            .otherwise(F.lit("decision_not_allowed")),
        )
        .otherwise(F.lit("wrong_type"))
    )
    rows = classified.where(F.col("status") != S.KEPT)
    extra = [c for c in ("year", "length") if c in classified.columns]
    return rows.select(
        "path",
        "status",
        reason.alias("reason"),
        F.when(F.col("status") == S.MISTYPED, F.col("bad_fields")).alias("bad_fields"),
        "content",
        *extra,
    )
