"""Yearly gzip tar archives of documents, read without unpacking anything to disk.

An archive is one row ``(archive_uri, content)``; Spark's ``binaryFile`` source gives
such rows for archive files in storage. Members are listed by a Python task over
Arrow batches: gzip streams cannot be split, so one archive is read by one task, and
its members leave the task in batches bounded by bytes.

An archive is first read to its end without keeping member bytes. Only when that
succeeds are its members emitted, so an archive cut off midway gives one error row
and no partial member list.
"""

from __future__ import annotations

import gzip
import io
import sys
import tarfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The member reader runs in executors' Python workers; ship its code with the task so
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBER_SCHEMA = "archive_uri string, path string, content binary, is_document boolean, error string"

_ARROW_SCHEMA = pa.schema(
    [
        ("archive_uri", pa.string()),
        ("path", pa.string()),
        ("content", pa.binary()),
        ("is_document", pa.bool_()),
        ("error", pa.string()),
    ]
)

# Upper bound on member bytes per Arrow batch handed back to Spark.
_BATCH_BYTES = 32 * 1024 * 1024
_BATCH_ROWS = 2048
_CHUNK = 1 << 20


def read_archive_files(spark: SparkSession, root: str, glob: str = "*.tar.gz") -> DataFrame:
    """Archive files below ``root`` as rows ``archive_uri, modification_time, length, content``."""
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
    )
    return df.select(
        F.col("path").alias("archive_uri"), F.col("modificationTime").alias("modification_time"), "length", "content"
    )


def read_archive_manifest(spark: SparkSession, root: str, glob: str = "*.tar.gz") -> DataFrame:
    """Archive files below ``root`` as rows ``archive_uri, modification_time, length``.

    Only the listing is read: the file source skips content that is not selected.
    """
    return read_archive_files(spark, root, glob).select("archive_uri", "modification_time", "length")


class _StrictMember(tarfile.TarInfo):
    """A member whose damaged or missing header is an error; tarfile would take it for the archive's end."""

    @classmethod
    def fromtarfile(cls, tar: tarfile.TarFile) -> tarfile.TarInfo:
        try:
            return super().fromtarfile(tar)
        except (tarfile.InvalidHeaderError, tarfile.TruncatedHeaderError, tarfile.EmptyHeaderError) as exc:
            raise tarfile.ReadError(f"damaged archive: {exc}") from exc


def _open(fileobj) -> tuple[gzip.GzipFile, tarfile.TarFile]:
    gz = gzip.GzipFile(fileobj=fileobj, mode="rb")
    return gz, tarfile.open(fileobj=gz, mode="r|", tarinfo=_StrictMember)


def _bytes_source(data: bytes):
    return lambda: io.BytesIO(data)


def _uri_source(uri: str):
    """Opens a fresh sequential stream of the archive at ``uri`` on each call."""

    def open_stream():
        from pyarrow import fs as pafs

        if uri.startswith("file:"):
            path = "/" + uri[len("file:"):].lstrip("/")
            return pafs.LocalFileSystem().open_input_stream(path, compression=None)
        filesystem, path = pafs.FileSystem.from_uri(uri)
        return filesystem.open_input_stream(path, compression=None)

    return open_stream


def check_archive(source) -> str | None:
    """Read the whole archive; return None when it reads to its end, else the error text.

    ``source`` is the archive's bytes, or a function that opens a stream of them.
    """
    if source is None:
        return "no content"
    opener = _bytes_source(source) if isinstance(source, (bytes, bytearray)) else source
    try:
        with opener() as raw:
            gz, tf = _open(raw)
            with tf:
                for _ in tf:
                    pass
            while gz.read(_CHUNK):
                pass
        return None
    except Exception as exc:  # any failure to read to the end marks the archive unreadable
        return f"{type(exc).__name__}: {exc}"


def _text(name: str) -> str:
    """A member name as text; bytes that are not UTF-8 become U+FFFD."""
    return name.encode("utf-8", "surrogateescape").decode("utf-8", "replace")


def iter_members(source, content: bool = True) -> Iterator[tuple[str, bytes | None]]:
    """Regular-file members of a readable archive, as (path exactly as stored, bytes or, without ``content``, None)."""
    opener = _bytes_source(source) if isinstance(source, (bytes, bytearray)) else source
    with opener() as raw:
        _, tf = _open(raw)
        with tf:
            for m in tf:
                if m.isreg():
                    f = tf.extractfile(m) if content else None
                    yield _text(m.name), (f.read() if f is not None else b"" if content else None)


def _members_of_batches(
    batches: Iterator[pa.RecordBatch], suffix: str, by_uri: bool = False, content: bool = True
) -> Iterator[pa.RecordBatch]:
    cols: dict[str, list] = {n: [] for n in _ARROW_SCHEMA.names}
    size = 0

    def flush() -> pa.RecordBatch:
        nonlocal cols, size
        out = pa.RecordBatch.from_pydict(cols, schema=_ARROW_SCHEMA)
        cols = {n: [] for n in _ARROW_SCHEMA.names}
        size = 0
        return out

    def add(uri, path, content, is_doc, error):
        nonlocal size
        cols["archive_uri"].append(uri)
        cols["path"].append(path)
        cols["content"].append(content)
        cols["is_document"].append(is_doc)
        cols["error"].append(error)
        size += len(content or b"")

    for batch in batches:
        uris = batch.column("archive_uri").to_pylist()
        contents = None if by_uri else batch.column("content")
        for i, uri in enumerate(uris):
            data = _uri_source(uri) if by_uri else contents[i].as_py()
            error = check_archive(data)
            if error is not None:
                add(uri, None, None, None, error)
            else:
                for path, member in iter_members(data, content):
                    add(uri, path, member, path.endswith(suffix), None)
                    if size >= _BATCH_BYTES or len(cols["path"]) >= _BATCH_ROWS:
                        yield flush()
            del data
            if size >= _BATCH_BYTES or len(cols["path"]) >= _BATCH_ROWS:
                yield flush()
    if cols["path"] or cols["error"]:
        yield flush()


def archive_members(archives: DataFrame, suffix: str = ".json", content: bool = True) -> DataFrame:
    """One row per regular-file member of every archive, or one error row per unreadable archive.

    Columns: archive_uri, path, content, is_document (path ends with ``suffix``), error.
    Without ``content``, members are only listed and that column is null.
    """
    src = archives.select("archive_uri", "content")
    return src.mapInArrow(lambda it: _members_of_batches(it, suffix, content=content), MEMBER_SCHEMA)


def archive_members_from_uris(
    manifest: DataFrame, suffix: str = ".json", archives_per_task: int = 1, content: bool = True
) -> DataFrame:
    """Like ``archive_members``, reading each archive from storage inside the task.

    ``manifest`` has an ``archive_uri`` column (``file:``, or any scheme Arrow's file
    systems open). The manifest is small, so it is spread to about
    ``archives_per_task`` archives per task; each archive is streamed twice, first to
    check that it reads to its end and then to emit members, holding one member at a
    time, so archive size is not bounded by task memory.
    """
    uris = manifest.select("archive_uri")
    n = max(1, -(-uris.count() // archives_per_task))
    spread = uris.repartition(n, "archive_uri")
    return spread.mapInArrow(lambda it: _members_of_batches(it, suffix, by_uri=True, content=content), MEMBER_SCHEMA)
