"""Published datasets as versions of per-year folders, switched atomically.

A version is a manifest: one line per year, ``<year>\t<folder>``. Each folder holds
that year's rows (with their ``year`` column) and is never changed after it is
written. Publishing a new version writes only the folders that change, writes a
new manifest, and then replaces the one-line pointer ``_CURRENT`` that names the
current manifest. Readers read the pointer once and then the folders it lists, so
they see the old version or the new one, never a mix; folders of years a merge does
not touch are shared between versions instead of being rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parquetry import schema as S
from parquetry.sinks.parquet import filesystem, list_dirs, remove_own_folder, rename, write_dataset

POINTER = "_CURRENT"
MANIFESTS = "_manifests"
DATA = "data"


def _write_text(spark: SparkSession, uri: str, text: str) -> None:
    fs, p, _ = filesystem(spark, uri)
    stream = fs.create(p, False)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()


def _read_text(spark: SparkSession, uri: str) -> str:
    fs, p, jvm = filesystem(spark, uri)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def _replace_pointer(spark: SparkSession, base: str, manifest_name: str) -> None:
    tmp = f"{base}/.{POINTER}.{uuid.uuid4().hex}"
    _write_text(spark, tmp, manifest_name)
    fs, src, jvm = filesystem(spark, tmp)
    dst = jvm.org.apache.hadoop.fs.Path(f"{base}/{POINTER}")
    if fs.exists(dst):
        fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
        opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        fc.rename(src, dst, opts)
    elif not fs.rename(src, dst):
        raise OSError(f"could not publish {base}")


def current_manifest(spark: SparkSession, base: str) -> dict[int, str]:
    """Year to folder of the current version (empty when nothing is published yet)."""
    base = base.rstrip("/")
    name = _current_name(spark, base)
    if name is None:
        return {}
    return _parse_manifest(_read_text(spark, f"{base}/{MANIFESTS}/{name}"))[0]


def previous_manifest(spark: SparkSession, base: str) -> dict[int, str]:
    """Year to folder of the version before the current one (empty when there is none)."""
    base = base.rstrip("/")
    name = _current_name(spark, base)
    if name is None:
        return {}
    previous = _parse_manifest(_read_text(spark, f"{base}/{MANIFESTS}/{name}"))[1]
    if previous is None:
        return {}
    return _parse_manifest(_read_text(spark, f"{base}/{MANIFESTS}/{previous}"))[0]


def _write_years(df: DataFrame, base: str) -> dict[int, str]:
    """Write ``df`` into one new folder per year in one job; year to folder."""
    spark = df.sparkSession
    run = uuid.uuid4().hex[:12]
    staging = f"{base}/{DATA}/_staging-{run}"
    # A copy of the year drives the folder split, so the files keep their own year column.
    write_dataset(df.withColumn("_year", F.col("year")), staging, partition_by=("_year",))
    folders = {}
    for d in list_dirs(spark, staging):
        if d.startswith("_year="):
            year = int(d[len("_year="):])
            folder = f"{base}/{DATA}/year-{year}-{run}"
            rename(spark, f"{staging}/{d}", folder)
            folders[year] = folder
    remove_own_folder(spark, staging)
    return folders


def _current_name(spark: SparkSession, base: str) -> str | None:
    fs, p, _ = filesystem(spark, f"{base}/{POINTER}")
    return _read_text(spark, f"{base}/{POINTER}").strip() if fs.exists(p) else None


def _publish(spark: SparkSession, base: str, manifest: dict[int, str], previous: str | None) -> None:
    """Make ``manifest`` current, unless another version took the place of ``previous`` meanwhile."""
    name = f"{uuid.uuid4().hex}.tsv"
    if _current_name(spark, base) != previous:
        raise RuntimeError(f"{base} has a newer version than the one this change started from; repeat the change")
    body = f"previous\t{previous or ''}\n" + "".join(f"{y}\t{manifest[y]}\n" for y in sorted(manifest))
    _write_text(spark, f"{base}/{MANIFESTS}/{name}", body)
    _replace_pointer(spark, base, name)


def _parse_manifest(text: str) -> tuple[dict[int, str], str | None]:
    years, previous = {}, None
    for line in text.splitlines():
        if not line.strip():
            continue
        left, right = line.split("\t", 1)
        if left == "previous":
            previous = right or None
        else:
            years[int(left)] = right
    return years, previous


def publish_by_year(df: DataFrame, base: str) -> dict[int, str]:
    """Publish ``df`` (with a ``year`` column) as a new current version; all years rewritten."""
    base = base.rstrip("/")
    previous = _current_name(df.sparkSession, base)
    folders = _write_years(df, base)
    _publish(df.sparkSession, base, folders, previous)
    return folders


def read_version(spark: SparkSession, manifest: dict[int, str], schema=None) -> DataFrame:
    """The rows of a version given by its manifest."""
    if not manifest:
        if schema is None:
            raise ValueError("nothing published")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*[manifest[y] for y in sorted(manifest)])


def read_current(spark: SparkSession, base: str, schema=None) -> DataFrame:
    """The rows of the current version."""
    return read_version(spark, current_manifest(spark, base), schema)


def merge_by_key(spark: SparkSession, base: str, new: DataFrame, key: str = S.KEY) -> dict[int, str]:
    """Replace every published row whose key occurs in ``new`` by the rows of ``new``, as a new version.

    ``new`` holds whole rows with their ``year``. Rows with a null key never match.
    Only the years that hold an affected published row, or a new row, are
    rewritten; the rest of the manifest is carried over unchanged.
    """
    base = base.rstrip("/")
    previous = _current_name(spark, base)
    manifest = current_manifest(spark, base)
    current = read_version(spark, manifest, new.schema)
    new_keys = new.where(F.col(key).isNotNull()).select(key).distinct()
    hit_years = current.join(new_keys, key, "left_semi").select("year")
    # At most one row per year reaches the driver.
    years = {r[0] for r in hit_years.union(new.select("year")).distinct().collect()}
    touched = current.where(F.col("year").isin(sorted(years))).join(new_keys, key, "left_anti")
    rewritten = _write_years(touched.unionByName(new.select(*current.columns)), base)
    merged = {y: f for y, f in manifest.items() if y not in years}
    merged.update(rewritten)
    _publish(spark, base, merged, previous)
    return merged


def _files(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Number and bytes of the data files in a folder."""
    fs, p, _ = filesystem(spark, folder)
    sizes = [f.getLen() for f in fs.listStatus(p) if f.isFile() and not f.getPath().getName().startswith(("_", "."))]
    return len(sizes), sum(sizes)


def compact(spark: SparkSession, base: str, key: str = S.KEY, file_bytes: int = 256 << 20) -> dict[int, tuple[int, int]]:
    """Rewrite the current version into files of about ``file_bytes`` in which ``key`` ascends from file to file.

    No row changes. The new version becomes current once all of its files are written; until
    then, readers see the old one, whose files stay. Returns each year's number of files before
    and after. Rows of one key may fill several files.
    """
    base = base.rstrip("/")
    previous, manifest = _current_name(spark, base), current_manifest(spark, base)
    if not manifest:
        return {}
    before = {year: _files(spark, folder) for year, folder in manifest.items()}
    n = max(1, -(-sum(size for _, size in before.values()) // file_bytes))
    rows = read_version(spark, manifest)
    spread = F.xxhash64(*(F.col(c) for c in rows.columns))
    order = ["_year", key, "_spread"]
    placed = rows.withColumn("_year", F.col("year")).withColumn("_spread", spread).repartitionByRange(n, *order).sortWithinPartitions(*order)
    target = f"{base}/{DATA}/{uuid.uuid4().hex[:12]}"
    write_dataset(placed.drop("_spread"), target, partition_by=("_year",))
    folders = {}
    for year in manifest:
        folders[year] = f"{target}/{year}.parquet"
        rename(spark, f"{target}/_year={year}", folders[year])
    _publish(spark, base, folders, previous)
    return {year: (before[year][0], _files(spark, folders[year])[0]) for year in manifest}
