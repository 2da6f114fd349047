"""Jobs over yearly archives listed as ``application_archives``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parquetry import schema as S
from parquetry.functions import paths as P
from parquetry.operators.documents import classify
from parquetry.operators.listings import first_names
from parquetry.session import apply_required_conf, stored
from parquetry.sources.archives import archive_members as members_of
from parquetry.sources.files import files_under, scan_documents
from parquetry.sources.tables import table

ARCHIVES = "application_archives"
FILES = "application_files"
PUBLISHED = "published_applications"

LOG = logging.getLogger(__name__)


def archive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of every archive, or one error row per unreadable archive; nothing unpacked to disk."""
    return members_of(table(spark, tables_dir, ARCHIVES))


def archive_funnel_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The conversion funnel per year folder for documents inside readable archives.

    The year is a member path's first segment; deduplication is within the year, by
    the smallest (archive_uri, path).
    """
    from parquetry.operators.audit import funnel
    from parquetry.plans.convert import archive_documents

    apply_required_conf(spark)
    docs = archive_documents(table(spark, tables_dir, ARCHIVES)).where(F.col("year").isNotNull())
    return funnel(classify(docs), by=("year",))


def archive_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive: readable, size, member counts, first five member paths and unsafe member paths.

    For an unreadable archive only its URI and ``readable`` are given; the rest is null.
    """
    archives = table(spark, tables_dir, ARCHIVES)
    listed = members_of(archives, content=False).select("archive_uri", "path", "is_document", "error")
    members = stored(listed, "archive_listing")  # each archive is read once for all figures below
    readable = members.groupBy("archive_uri").agg(F.count_if(F.col("error").isNotNull()).alias("errors"))
    ok = members.where(F.col("error").isNull())
    counts = ok.groupBy("archive_uri").agg(
        F.count("*").alias("n_members"),
        F.count_if("is_document").alias("n_documents"),
        F.count_if(P.is_unsafe_member("path")).alias("unsafe_members"),
    )
    firsts = first_names(ok.select("archive_uri", "path"), "archive_uri", "path", 5, "first_members")
    base = archives.select("archive_uri", "length").join(readable, "archive_uri", "left")
    is_readable = F.coalesce(F.col("errors"), F.lit(0)) == 0
    out = base.join(counts, "archive_uri", "left").join(firsts, "archive_uri", "left")
    return out.select(
        "archive_uri",
        is_readable.alias("readable"),
        F.when(is_readable, F.col("length")).alias("length"),
        F.when(is_readable, F.coalesce("n_members", F.lit(0))).cast("bigint").alias("n_members"),
        F.when(is_readable, F.coalesce("n_documents", F.lit(0))).cast("bigint").alias("n_documents"),
        F.when(is_readable, F.coalesce("first_members", F.array().cast("array<string>"))).alias("first_members"),
        F.when(is_readable, F.coalesce("unsafe_members", F.lit(0))).cast("bigint").alias("unsafe_members"),
    )


def verify_extraction(spark: SparkSession, tables_dir: str, root: str = S.DEFAULT_TREE_ROOT) -> DataFrame:
    """Where the document tree and the archives it came from differ: missing, altered or never archived files.

    Members and files are compared by digests, so no content is shuffled or unpacked to disk.
    An archive lists its members in order, and the last one of a repeated path counts, as when
    it is unpacked.
    """
    members = members_of(table(spark, tables_dir, ARCHIVES))
    place = F.monotonically_increasing_id()  # grows along an archive, which one task reads
    listed = stored(members.select("archive_uri", "path", place.alias("place"), F.sha2("content", 256).alias("digest"), "error"), "archive-digests")
    last = listed.where("error IS NULL").groupBy("archive_uri", "path").agg(F.max_by("digest", "place").alias("digest"))
    files = files_under(table(spark, tables_dir, FILES), root)
    files = stored(files.select(P.relative_path("path", root).alias("path"), F.sha2("content", 256).alias("file_digest")), "file-digests")

    outcome = (
        F.when(P.is_unsafe_member("path"), "unsafe").when(F.col("file_digest").isNull(), "missing")
        .when(F.col("digest") == F.col("file_digest"), "same").otherwise("different")
    )
    archived = last.join(files, "path", "left").select("archive_uri", "path", outcome.alias("outcome"))
    unreadable = listed.where("error IS NOT NULL").select("archive_uri", F.lit(None).cast("string").alias("path"), F.lit("unreadable").alias("outcome"))
    extra = files.join(last.where(~P.is_unsafe_member("path")), "path", "left_anti")
    return archived.union(unreadable).union(extra.select(F.lit(None).cast("string"), "path", F.lit("extra")))


def trace_applications(spark: SparkSession, tables_dir: str, root: str = S.DEFAULT_TREE_ROOT) -> DataFrame:
    """Where each application number occurs: loose documents, archived documents and published rows.

    Shows decided applications that were never published, and published ones without a source.
    Only documents that a conversion would keep count; null numbers give no row. Unreadable
    archives add nothing and are reported in the log. Each source is counted per number before
    anything is shuffled, so a number that holds many documents costs no more than others.
    """
    apply_required_conf(spark)
    members = members_of(table(spark, tables_dir, ARCHIVES)).where("is_document OR error IS NOT NULL")
    members = members.select("archive_uri", "path", "content", F.octet_length("content").cast("bigint").alias("length"), "error")
    judged = classify(members.repartition("archive_uri", "path"))  # parsed by all tasks, not only by those that unpacked an archive
    unreadable = F.col("error").isNotNull()
    number = F.when(~unreadable & (F.col("status") == S.KEPT), F.col(S.KEY))
    archived = stored(judged.groupBy(number.alias(S.KEY), unreadable.alias("unreadable")).count(), "archived-numbers")
    if bad := archived.where("unreadable").agg(F.sum("count")).first()[0]:
        LOG.warning("unreadable archives: %d", bad)

    loose = classify(scan_documents(table(spark, tables_dir, FILES), root)).where(F.col("status") == S.KEPT)
    sources = {
        "n_loose": loose.groupBy(S.KEY).count(),
        "n_archived": archived.select(S.KEY, "count"),
        "n_published": table(spark, tables_dir, PUBLISHED).groupBy(S.KEY).count(),
    }
    counts = None
    for name, found in sources.items():
        found = found.where(F.col(S.KEY).isNotNull()).select(S.KEY, *(F.col("count") if n == name else F.lit(0).cast("bigint") for n in sources)).toDF(S.KEY, *sources)
        counts = found if counts is None else counts.union(found)
    state = F.when(F.col("n_published") == 0, "unpublished").when(F.col("n_loose") + F.col("n_archived") == 0, "no_source").otherwise("covered")
    return counts.groupBy(S.KEY).agg(*(F.sum(n).alias(n) for n in sources)).withColumn("state", state)
