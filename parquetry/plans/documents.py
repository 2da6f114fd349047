"""Jobs over a raw document tree listed as ``application_files``.

Each job takes a session and the folder holding the tables, reads the file table,
and returns a DataFrame; ``root`` is where the tree is mounted in the listing's paths
and ``year`` restricts a job to one year folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parquetry import schema as S
from parquetry.operators import audit as A
from parquetry.operators import dedup as Dd
from parquetry.operators import documents as D
from parquetry.operators import records as R
from parquetry.operators.history import version_chains
from parquetry.operators.repair import recovered
from parquetry.session import apply_required_conf, scratch_path, stored
from parquetry.sinks.parquet import write_dataset
from parquetry.sources import files as Fs
from parquetry.sources.tables import table

FILES = "application_files"


def _scanned(spark: SparkSession, tables_dir: str, root: str, year=None) -> DataFrame:
    apply_required_conf(spark)
    return Fs.scan_documents(table(spark, tables_dir, FILES), root, year)


def _classified(spark: SparkSession, tables_dir: str, root: str, year=None) -> DataFrame:
    return D.classify(_scanned(spark, tables_dir, root, year))


def _kept_records(spark: SparkSession, tables_dir: str, root: str, year=None) -> DataFrame:
    return D.conform(_classified(spark, tables_dir, root, year), keep=("path", "year"))


def scan_documents(spark: SparkSession, tables_dir: str, root: str = S.DEFAULT_TREE_ROOT, year=None) -> DataFrame:
    """Files that count as documents under the case-sensitive ``.json`` name rule: path, year, length."""
    return _scanned(spark, tables_dir, root, year).select("path", "year", "length")


def parse_documents(spark: SparkSession, tables_dir: str, root: str = S.DEFAULT_TREE_ROOT, year=None) -> DataFrame:
    """Whether each scanned file holds exactly one JSON object, and its number of members."""
    return D.parse_report(D.parse_documents(_scanned(spark, tables_dir, root, year)))


def document_status(spark: SparkSession, tables_dir: str, root: str = S.DEFAULT_TREE_ROOT, year=None) -> DataFrame:
    """One status per scanned file (malformed, filtered, mistyped, kept), with key and decision of kept files."""
    return _classified(spark, tables_dir, root, year).select("path", "status", S.KEY, "decision")


def filter_decisions(
    spark: SparkSession, tables_dir: str, root: str = S.DEFAULT_TREE_ROOT, year=None,
    allowed: Sequence[str] = S.ALLOWED_DECISIONS,
) -> DataFrame:
    """Parsed documents whose decision is exactly an allowed value: path, decision."""
    return D.filter_decisions(D.parse_documents(_scanned(spark, tables_dir, root, year)), allowed)


def type_check(spark: SparkSession, tables_dir: str, root: str = S.DEFAULT_TREE_ROOT, year=None) -> DataFrame:
    """Documents passing the decision rule, with the declared members holding a wrong JSON type."""
    return D.type_check(D.parse_documents(_scanned(spark, tables_dir, root, year)))


def drop_text_fields(
    spark: SparkSession, tables_dir: str, root: str = S.DEFAULT_TREE_ROOT, year=None,
    names: Sequence[str] = S.INPUT_ONLY_FIELDS,
) -> DataFrame:
    """Per parsed document: how many of the named fields it drops and how many members remain."""
    return D.drop_text_fields(D.parse_documents(_scanned(spark, tables_dir, root, year)), names)


def conform_records(spark: SparkSession, tables_dir: str, root: str = S.DEFAULT_TREE_ROOT, year=None) -> DataFrame:
    """Kept documents in the fixed 24-column layout, after their path."""
    return D.conform(_classified(spark, tables_dir, root, year), keep=("path",))


def field_discovery(spark: SparkSession, tables_dir: str, root: str = S.DEFAULT_TREE_ROOT, year=None) -> DataFrame:
    """Per top-level member name over all parsed documents: how many hold it, and whether it is declared."""
    return D.field_discovery(D.parse_documents(_scanned(spark, tables_dir, root, year)))


def schema_drift_report(spark: SparkSession, tables_dir: str, root: str = S.DEFAULT_TREE_ROOT, year=None) -> DataFrame:
    """Undeclared members at top level and inside inventors, with the declared name they differ from in case."""
    return D.schema_drift_report(D.parse_documents(_scanned(spark, tables_dir, root, year)))


def raw_decision_values(spark: SparkSession, tables_dir: str, root: str = S.DEFAULT_TREE_ROOT, year=None) -> DataFrame:
    """Every raw decision value before filtering, by JSON kind, with document counts."""
    return D.raw_decision_values(D.parse_documents(_scanned(spark, tables_dir, root, year)))


def tree_size_by_year(spark: SparkSession, tables_dir: str, root: str = S.DEFAULT_TREE_ROOT) -> DataFrame:
    """Per year folder: files, documents, empty documents and bytes."""
    return Fs.tree_size_by_year(table(spark, tables_dir, FILES), root)


def modification_years_by_folder(spark: SparkSession, tables_dir: str, root: str = S.DEFAULT_TREE_ROOT) -> DataFrame:
    """Scanned files and bytes per year folder and UTC year of modification time.

    Shows how far back arriving files are dated, which a streaming watermark has to
    allow for, and which folders receive back-dated files.
    """
    apply_required_conf(spark)
    scanned = Fs.scan_documents(table(spark, tables_dir, FILES), root).where(F.col("year").isNotNull())
    return scanned.groupBy("year", F.year("modification_time").alias("modified_year")).agg(
        F.count("*").alias("n_files"), F.sum("length").cast("bigint").alias("bytes")
    )


def file_name_audit(spark: SparkSession, tables_dir: str, root: str = S.DEFAULT_TREE_ROOT) -> DataFrame:
    """Per file under the root: counted as a document, hidden from default scans, empty, name suffix."""
    return Fs.file_name_audit(table(spark, tables_dir, FILES), root)


def identical_file_copies(spark: SparkSession, tables_dir: str, root: str = S.DEFAULT_TREE_ROOT) -> DataFrame:
    """Groups of scanned files with identical bytes."""
    return A.identical_file_copies(_scanned(spark, tables_dir, root))


def conversion_funnel(spark: SparkSession, tables_dir: str, root: str = S.DEFAULT_TREE_ROOT, year=None) -> DataFrame:
    """Files scanned, rejected at each check, kept, skipped as duplicates and written."""
    return A.funnel(_classified(spark, tables_dir, root, year))


def funnel_by_year(spark: SparkSession, tables_dir: str, root: str = S.DEFAULT_TREE_ROOT) -> DataFrame:
    """The conversion funnel per year folder, deduplicating within each year, in one pass."""
    c = _classified(spark, tables_dir, root).where(F.col("year").isNotNull())
    return A.funnel(c, by=("year",))


def skipped_duplicates(spark: SparkSession, tables_dir: str, root: str = S.DEFAULT_TREE_ROOT, year=None) -> DataFrame:
    """Kept documents that lose deduplication, with the path of the record kept for their key."""
    kept = _classified(spark, tables_dir, root, year).where(F.col("status") == S.KEPT).select("path", S.KEY)
    kept = stored(kept, "kept_keys")  # winners and losers both come from these rows; documents are parsed once
    return Dd.losers_with_winner(kept, S.KEY, "path").select("path", S.KEY, "winner_path")


def quarantine_rejected_documents(
    spark: SparkSession, tables_dir: str, root: str = S.DEFAULT_TREE_ROOT, year=None, output: str | None = None
) -> DataFrame:
    """Set aside every scanned file that is not kept, with status, reason, wrongly typed fields and bytes.

    The quarantine is written as its own dataset, ``<output>/quarantine`` (beside the
    converted datasets of the same output folder), and returned as read back.
    """
    out = output or scratch_path(spark, "quarantine")
    target = f"{out.rstrip('/')}/quarantine"
    rows = D.quarantine(_classified(spark, tables_dir, root, year)).select("path", "status", "reason", "bad_fields", "content")
    write_dataset(rows, target)
    return spark.read.parquet(target)


def quarantine_reason_counts(
    spark: SparkSession, tables_dir: str, root: str = S.DEFAULT_TREE_ROOT, year=None
) -> DataFrame:
    """Rejected files per year folder, status and reason, with their bytes: which repairs matter most."""
    q = D.quarantine(_classified(spark, tables_dir, root, year).select("path", "year", "length", "status", "doc", "bad_fields", "content"))
    return q.groupBy("year", "status", "reason").agg(F.count("*").alias("n_files"), F.sum("length").cast("bigint").alias("bytes"))


def conflicting_versions(spark: SparkSession, tables_dir: str, root: str = S.DEFAULT_TREE_ROOT, year=None) -> DataFrame:
    """Keys kept more than once: records, differing versions and year folders."""
    return A.conflicting_versions(_kept_records(spark, tables_dir, root, year))


def decision_conflicts(spark: SparkSession, tables_dir: str, root: str = S.DEFAULT_TREE_ROOT, year=None) -> DataFrame:
    """Keys kept both as accepted and as rejected, with the decision the first path carries."""
    kept = _classified(spark, tables_dir, root, year).where(F.col("status") == S.KEPT)
    return A.decision_conflicts(kept.select("path", S.KEY, "decision"))


def keys_across_years(spark: SparkSession, tables_dir: str, root: str = S.DEFAULT_TREE_ROOT, year=None) -> DataFrame:
    """Keys kept under two or more year folders."""
    kept = _classified(spark, tables_dir, root, year).where(F.col("status") == S.KEPT)
    return A.keys_across_years(kept.select(S.KEY, "year"))


def key_hygiene(spark: SparkSession, tables_dir: str, root: str = S.DEFAULT_TREE_ROOT, year=None) -> DataFrame:
    """Kept records whose key is missing, empty, padded or not all digits."""
    kept = _classified(spark, tables_dir, root, year).where(F.col("status") == S.KEPT)
    return R.key_hygiene(kept.select("path", S.KEY))


def long_text_fields(
    spark: SparkSession, tables_dir: str, root: str = S.DEFAULT_TREE_ROOT, year=None, threshold: int = 1_000_000
) -> DataFrame:
    """Kept records with a string field of at least ``threshold`` code points."""
    return R.long_text_fields(_kept_records(spark, tables_dir, root, year), threshold)


def recover_rejected_documents(spark: SparkSession, tables_dir: str, root: str = S.DEFAULT_TREE_ROOT, year=None) -> DataFrame:
    """Records of rejected files whose faults are harmless, with the repairs that each needed.

    The files themselves stay as they are. How many remain rejected is logged.
    """
    return recovered(_classified(spark, tables_dir, root, year))


def application_history(spark: SparkSession, tables_dir: str, root: str = S.DEFAULT_TREE_ROOT) -> DataFrame:
    """Every version of each application that deduplication would discard, with its period and what changed."""
    return version_chains(_kept_records(spark, tables_dir, root))


# Reference SQL (DuckDB) over the table ``application_files`` for jobs that need only
# paths, lengths and bytes, with the tree mounted at ``file:/mnt/corpus/raw/``.
SCAN_DOCUMENTS_SQL = r"""
SELECT path, CASE WHEN contains(substr(path, 22), '/') THEN split_part(substr(path, 22), '/', 1) END AS year, length
FROM application_files WHERE starts_with(path, 'file:/mnt/corpus/raw/') AND ends_with(path, '.json')
"""

TREE_SIZE_BY_YEAR_SQL = r"""
SELECT year, count(*)::BIGINT AS n_files,
       count(*) FILTER (WHERE ends_with(path, '.json'))::BIGINT AS n_scanned,
       count(*) FILTER (WHERE ends_with(path, '.json') AND length = 0)::BIGINT AS n_empty,
       sum(length)::BIGINT AS bytes
FROM (SELECT path, length, split_part(substr(path, 22), '/', 1) AS year FROM application_files
      WHERE starts_with(path, 'file:/mnt/corpus/raw/') AND contains(substr(path, 22), '/'))
GROUP BY year
"""

FILE_NAME_AUDIT_SQL = r"""
SELECT path, ends_with(path, '.json') AS scanned,
       regexp_matches(substr(path, 22), '(^|/)[_.]') AS hidden,
       length = 0 AS empty,
       CASE WHEN contains(substr(name, 2), '.') THEN regexp_extract(name, '[^.]*$') ELSE '' END AS suffix
FROM (SELECT *, regexp_extract(path, '[^/]*$') AS name FROM application_files)
WHERE starts_with(path, 'file:/mnt/corpus/raw/')
"""

MODIFICATION_YEARS_BY_FOLDER_SQL = r"""
SELECT split_part(substr(path, 22), '/', 1) AS year,
       year(timezone('UTC', modification_time))::INTEGER AS modified_year,
       count(*)::BIGINT AS n_files, sum(length)::BIGINT AS bytes
FROM application_files
WHERE starts_with(path, 'file:/mnt/corpus/raw/') AND ends_with(path, '.json') AND contains(substr(path, 22), '/')
GROUP BY 1, 2
"""

IDENTICAL_FILE_COPIES_SQL = r"""
SELECT min(path) AS first_path, count(*)::BIGINT AS n_files, list_sort(list(path)) AS paths, any_value(length) AS length
FROM application_files
WHERE starts_with(path, 'file:/mnt/corpus/raw/') AND ends_with(path, '.json') AND length > 0
GROUP BY content HAVING count(*) >= 2
"""
