"""The fixed record layout of a converted application and related constants."""

from __future__ import annotations

from pyspark.sql import types as T

# The five members of one inventor, in stored order.
INVENTOR_FIELDS = (
    "inventor_city",
    "inventor_country",
    "inventor_name_first",
    "inventor_name_last",
    "inventor_state",
)

INVENTOR_TYPE = T.StructType([T.StructField(n, T.StringType()) for n in INVENTOR_FIELDS])

# The 24 record columns, in stored order, with their Spark types.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("application_number", T.StringType()),
        T.StructField("publication_number", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("decision", T.StringType()),
        T.StructField("date_produced", T.StringType()),
        T.StructField("date_published", T.StringType()),
        T.StructField("main_cpc_label", T.StringType()),
        T.StructField("cpc_labels", T.ArrayType(T.StringType())),
        T.StructField("main_ipcr_label", T.StringType()),
        T.StructField("ipcr_labels", T.ArrayType(T.StringType())),
        T.StructField("patent_number", T.StringType()),
        T.StructField("filing_date", T.StringType()),
        T.StructField("patent_issue_date", T.StringType()),
        T.StructField("abandon_date", T.StringType()),
        T.StructField("uspc_class", T.StringType()),
        T.StructField("uspc_subclass", T.StringType()),
        T.StructField("examiner_id", T.StringType()),
        T.StructField("examiner_name_last", T.StringType()),
        T.StructField("examiner_name_first", T.StringType()),
        T.StructField("examiner_name_middle", T.StringType()),
        T.StructField("inventor_list", T.ArrayType(INVENTOR_TYPE)),
        T.StructField("abstract", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("full_description", T.StringType()),
    ]
)

RECORD_FIELDS = tuple(f.name for f in RECORD_SCHEMA.fields)
STRING_FIELDS = tuple(f.name for f in RECORD_SCHEMA.fields if isinstance(f.dataType, T.StringType))
STRING_LIST_FIELDS = ("cpc_labels", "ipcr_labels")
INVENTOR_LIST_FIELD = "inventor_list"

# Top-level members a source document may carry that the record layout drops.
INPUT_ONLY_FIELDS = ("claims", "background")
DECLARED_INPUT_FIELDS = RECORD_FIELDS + INPUT_ONLY_FIELDS

# Decision values that a converted record may carry.
ALLOWED_DECISIONS = ("ACCEPTED", "REJECTED")

# The key column of a record and the text columns whose lengths matter to readers.
KEY = "application_number"
TEXT_FIELDS = ("title", "abstract", "summary", "full_description")
DATE_FIELDS = ("date_produced", "date_published", "filing_date", "patent_issue_date", "abandon_date")

# Folder that published datasets live under, locally and in an object store.
DEFAULT_OUTPUT_PREFIX = "patents_processed"

# Document statuses, in the order the checks run.
MALFORMED, FILTERED, MISTYPED, KEPT = "malformed", "filtered", "mistyped", "kept"
STATUSES = (MALFORMED, FILTERED, MISTYPED, KEPT)


def record_ddl() -> str:
    """The record layout as a Spark DDL string."""
    return RECORD_SCHEMA.simpleString()[len("struct<") : -1]

# Where the raw document tree is mounted, as paths in a file listing name it.
DEFAULT_TREE_ROOT = "file:/mnt/corpus/raw/"
# Default year of a conversion and default root of published datasets in a store listing.
DEFAULT_YEAR = 2018
DEFAULT_STORE_ROOT = "patents_processed"
