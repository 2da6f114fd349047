"""Expressions over raw JSON documents held as variants, written as Spark SQL text.

A document is valid when its bytes are UTF-8 and hold exactly one JSON object and
nothing else but JSON white space. Spark's variant parser reads one JSON value and
ignores what follows it, so the text is wrapped as ``[<text>,"<sentinel>"]``: the
wrapped value parses to a two-element array ending in the sentinel only when the
document is one complete value with nothing after it.

The checks are generated from the record layout as SQL text, so a whole check is
handed to Spark in one call instead of being assembled node by node from Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from parquetry import schema as S

# A string no document is expected to end with; it marks the end of the wrapped text.
END_SENTINEL = "#parquetry:end-of-document:7f3a9c#"


def q(name: str) -> str:
    """A quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def member_path(name: str) -> str:
    """Variant path that selects the top-level member ``name`` exactly."""
    if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        return "$." + name
    return '$["' + name.replace("\\", "\\\\").replace('"', '\\"') + '"]'


def _lit(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


# ---- SQL text builders -------------------------------------------------------------

# Any length and depth the parser can hold, and nothing that standard JSON forbids.
PARSER_OPTIONS = """
    'maxStringLen', '2147483647', 'maxNumLen', '2147483647', 'maxNestingDepth', '1000000',
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"""


def wrapped_parts_sql(content: str) -> str:
    """The document text parsed as ``[<text>,"<sentinel>"]``: an array of variants, or null."""
    wrapped = f"""from_json(concat('[', cast({content} AS STRING), ',"{END_SENTINEL}"]'), 'variant', map({PARSER_OPTIONS}))"""
    return f"try_variant_get({wrapped}, '$', 'array<variant>')"


def is_object_sql(v: str) -> str:
    """True when a variant holds a JSON object; a cast to an empty struct reads no members."""
    return f"(try_variant_get({v}, '$', 'struct<>') IS NOT NULL)"


def one_object_sql(content: str, parts: str) -> str:
    """True when ``content`` is UTF-8 and ``parts`` (from ``wrapped_parts_sql``) holds exactly one object."""
    return (
        f"coalesce(is_valid_utf8(cast({content} AS STRING)) AND size({parts}) = 2"
        f" AND try_variant_get(get({parts}, 1), '$', 'string') = {_lit(END_SENTINEL)}"
        f" AND {is_object_sql(f'get({parts}, 0)')}, false)"
    )


def _missing(v: str) -> str:
    return f"({v} IS NULL OR is_variant_null({v}))"


def type_ok_sql(v: str, name: str) -> str:
    """True when ``v``, the variant held by declared member ``name``, has its declared JSON type."""
    if name in S.STRING_LIST_FIELDS:
        # Elements merge to STRING when all are strings or null; to VOID when all null or empty.
        return f"({_missing(v)} OR schema_of_variant({v}) IN ('ARRAY<STRING>', 'ARRAY<VOID>'))"
    if name == S.INVENTOR_LIST_FIELD:
        members = " AND ".join(
            f"(try_variant_get(e, {_lit(member_path(n))}, 'variant') IS NULL"
            f" OR is_variant_null(try_variant_get(e, {_lit(member_path(n))}, 'variant'))"
            f" OR schema_of_variant(try_variant_get(e, {_lit(member_path(n))}, 'variant')) = 'STRING')"
            for n in S.INVENTOR_FIELDS
        )
        element_ok = f"is_variant_null(e) OR ({is_object_sql('e')} AND {members})"
        elements = f"try_variant_get({v}, '$', 'array<variant>')"
        return (
            f"({_missing(v)} OR (schema_of_variant({v}) LIKE 'ARRAY<%'"
            f" AND coalesce(forall({elements}, e -> {element_ok}), false)))"
        )
    return f"({_missing(v)} OR schema_of_variant({v}) = 'STRING')"


def allowed_sql(v: str, allowed) -> str:
    """True when a variant holds a string equal to one of ``allowed``."""
    values = ", ".join(_lit(a) for a in allowed)
    return f"coalesce(schema_of_variant({v}) = 'STRING' AND try_variant_get({v}, '$', 'string') IN ({values}), false)"


def string_value_sql(v: str) -> str:
    """A variant's string when it holds a JSON string, else null."""
    return f"IF(schema_of_variant({v}) = 'STRING', try_variant_get({v}, '$', 'string'), NULL)"


def kind_sql(v: str) -> str:
    """JSON type of a variant member: absent, null, string, number, boolean, object or array."""
    return (
        f"CASE WHEN {v} IS NULL THEN 'absent' WHEN is_variant_null({v}) THEN 'null'"
        f" WHEN schema_of_variant({v}) = 'STRING' THEN 'string'"
        f" WHEN schema_of_variant({v}) = 'BOOLEAN' THEN 'boolean'"
        f" WHEN schema_of_variant({v}) LIKE 'OBJECT<%' THEN 'object'"
        f" WHEN schema_of_variant({v}) LIKE 'ARRAY<%' THEN 'array' ELSE 'number' END"
    )


def members_struct_sql(doc: str, names=S.RECORD_FIELDS) -> str:
    """The named members of an object variant, each still a variant, read in one pass."""
    fields = ",".join(f"{q(n)}:variant" for n in names)
    return f"try_variant_get({doc}, '$', 'struct<{fields}>')"


def member_sql(doc: str, name: str) -> str:
    """The member ``name`` of an object variant, as a variant; null when absent."""
    return f"try_variant_get({doc}, {_lit(member_path(name))}, 'variant')"


def member_names_sql(doc: str) -> str:
    """Distinct top-level member names of an object variant, sorted ascending."""
    return f"map_keys(try_variant_get({doc}, '$', 'map<string,variant>'))"


# ---- Column forms ------------------------------------------------------------------

def member(doc: str, name: str) -> Column:
    return F.expr(member_sql(doc, name))


def member_names(doc: str) -> Column:
    return F.expr(member_names_sql(doc))


def json_kind(v: str) -> Column:
    return F.expr(kind_sql(v))


def field_type_ok(doc: str, name: str) -> Column:
    """True when the declared member ``name`` of ``doc`` holds its declared JSON type."""
    return F.expr(type_ok_sql(member_sql(doc, name), name))


def bad_fields_sql(ok_column: dict[str, str]) -> str:
    """Names (sorted) whose check column is false; ``ok_column`` maps name to check SQL."""
    items = ", ".join(f"IF({ok_column[n]}, NULL, {_lit(n)})" for n in sorted(ok_column))
    return f"array_compact(array({items}))"


def bad_fields(doc: str) -> Column:
    """Declared record members holding a wrong JSON type, sorted ascending."""
    return F.expr(bad_fields_sql({n: type_ok_sql(member_sql(doc, n), n) for n in S.RECORD_FIELDS}))


def decision_allowed(doc: str, allowed) -> Column:
    """True when member ``decision`` is a string equal to one of ``allowed``."""
    return F.expr(allowed_sql(member_sql(doc, "decision"), allowed))


def string_member(doc: str, name: str) -> Column:
    """The member ``name`` when it is a JSON string, else null."""
    return F.expr(string_value_sql(member_sql(doc, name)))


def conformed_record(doc: str) -> Column:
    """The document cast to the fixed record struct.

    Members match by exact name; undeclared members, at any depth, are dropped. For
    a document that passed the type check the cast is exact; for others a wrongly
    typed value is cast to the declared type where Spark can, else null.
    """
    return F.expr(f"try_variant_get({doc}, '$', '{S.RECORD_SCHEMA.simpleString()}')")
