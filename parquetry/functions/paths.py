"""Column expressions over file paths and object-store keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text up to and including the first segment that ends with ".parquet" and is followed by "/".
_DATASET_FOLDER_RE = r"^((?:[^/]*/)*?[^/]*\.parquet)/"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def under_root(path: Column | str, root: str) -> Column:
    """True when the path lies under ``root`` (a prefix match on the text)."""
    return _c(path).startswith(root)


def relative_path(path: Column | str, root: str) -> Column:
    """The path with the ``root`` prefix removed."""
    return F.substring(_c(path), len(root) + 1, 1 << 30)


def year_segment(path: Column | str, root: str) -> Column:
    """The first folder below ``root``; null for a file directly in the root."""
    rel = relative_path(path, root)
    return F.when(F.instr(rel, "/") > 0, F.substring_index(rel, "/", 1))


def file_name(path: Column | str) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(_c(path), "/", -1)


def is_json_name(path: Column | str) -> Column:
    """True when the file name ends with ``.json`` in exactly that case."""
    return _c(path).endswith(".json")


def is_hidden_below(path: Column | str, root: str) -> Column:
    """True when the file name, or a folder between root and file, starts with ``_`` or ``.``."""
    rel = relative_path(path, root)
    return rel.rlike(r"(^|/)[_.]")


def name_suffix(path: Column | str) -> Column:
    """Text of the file name after its last ``.``; ``""`` when no ``.`` follows its first character."""
    name = file_name(path)
    rest = F.substring(name, 2, 1 << 30)
    return F.when(F.instr(rest, ".") > 0, F.substring_index(name, ".", -1)).otherwise(F.lit(""))


def dataset_folder(key: Column | str) -> Column:
    """The dataset folder of an object key, or null when the key has none."""
    found = F.regexp_extract(_c(key), _DATASET_FOLDER_RE, 1)
    return F.when(found != "", found)


def after_folder(key: Column | str, folder: Column) -> Column:
    """Text of ``key`` after ``<folder>/``."""
    return F.substring(_c(key), F.length(folder) + 2, 1 << 30)


def is_unsafe_member(path: Column | str) -> Column:
    """True for an archive member path that is absolute or has a ``..`` segment."""
    p = _c(path)
    return p.startswith("/") | p.rlike(r"(^|/)\.\.(/|$)")
