"""Shards cut from a Hilbert curve through the metadata of documents.

Each metadata dimension is quantised into cells of about equal weight; the Hilbert curve
visits neighbouring cells one after another, so a run of the curve covers a small box in
every dimension. Files written from such runs have narrow minima and maxima in all of them,
and a filter on any one dimension skips most files. DataFrame expressions only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parquetry.llm.tables import running_total, stored
from parquetry.sources.tables import table

BITS = 5  # cells per dimension: 2 ** BITS


def with_text_rank(rows: DataFrame, column: str) -> DataFrame:
    """Add ``rank_<column>``: how many rows hold a smaller string. Null counts as empty."""
    value = F.coalesce(column, F.lit("")).alias(column)
    values = running_total(rows.select(value).groupBy(column).agg(F.count(F.lit(1)).alias("n")), [column], "n", f"{column}-values")
    values = values.select(F.col(column).alias("value"), F.col("before").cast("double").alias(f"rank_{column}"))
    return rows.join(values, F.coalesce(column, F.lit("")) == F.col("value")).drop("value")


def _curve_place(cells: DataFrame, dims: list[str], bits: int) -> DataFrame:
    """Add ``place``, the position of each cell on the Hilbert curve (Skilling's transform).

    ``cells`` holds one row per used cell, at most 2 ** (bits * dimensions) of them.
    """
    n = len(dims)
    x = F.array(*(F.col(d).cast("long") for d in dims))

    def put(a: Column, values: dict[int, Column]) -> Column:
        return F.array(*(values.get(i, a[i]) for i in range(n)))

    frame = cells.withColumn("x", x)
    for bit in reversed(range(1, bits)):
        q, p = 1 << bit, (1 << bit) - 1
        for i in range(n):
            a = F.col("x")
            swap = (a[0].bitwiseXOR(a[i])).bitwiseAND(F.lit(p))
            turned = F.when(a[i].bitwiseAND(F.lit(q)) != 0, put(a, {0: a[0].bitwiseXOR(F.lit(p))})).otherwise(
                put(a, {0: a[0].bitwiseXOR(swap), i: a[i].bitwiseXOR(swap)}) if i else a
            )
            frame = frame.withColumn("x", turned)
    for i in range(1, n):
        frame = frame.withColumn("x", put(F.col("x"), {i: F.col("x")[i].bitwiseXOR(F.col("x")[i - 1])}))
    low = F.lit(0)
    for bit in reversed(range(1, bits)):
        low = low.bitwiseXOR(F.when(F.col("x")[n - 1].bitwiseAND(F.lit(1 << bit)) != 0, F.lit((1 << bit) - 1)).otherwise(F.lit(0)))
    frame = frame.withColumn("low", low)
    place = F.lit(0).cast("long")
    for bit in reversed(range(bits)):
        for i in range(n):
            one = F.shiftright(F.col("x")[i].bitwiseXOR(F.col("low")), bit).bitwiseAND(F.lit(1))
            place = F.shiftleft(place, 1).bitwiseOR(one)
    return frame.withColumn("place", place).drop("x", "low")


def hilbert_order(rows: DataFrame, dims: dict[str, Column], bits: int = BITS) -> DataFrame:
    """Add ``place``, the curve position of each row's cell; dimensions are numbers, null counts as lowest.

    Cell borders are quantiles over all rows, repeated where a value is frequent, so each dimension uses its whole range.
    """
    frame = rows.withColumns({f"dim_{k}": F.coalesce(c.cast("double"), F.lit(-1.0)) for k, c in dims.items()})
    shares = [i / 2**bits for i in range(1, 2**bits)]
    borders = frame.agg(*(F.percentile_approx(f"dim_{k}", shares, 10_000).alias(k) for k in dims)).first()
    cells = {f"cell_{k}": F.size(F.filter(F.array(*map(F.lit, borders[k] or [])), F.col(f"dim_{k}").__gt__)) for k in dims}
    frame = frame.withColumns(cells).drop(*(f"dim_{k}" for k in dims))
    places = _curve_place(frame.select(*cells).distinct(), list(cells), bits)  # at most 2 ** (bits * dims) rows
    return frame.join(F.broadcast(places), list(cells)).drop(*cells)


def shard_documents(docs: DataFrame, shards: int = 40, carry: Sequence[str] = ()) -> DataFrame:
    """Give every row a ``shard`` and its ``slot`` there, in curve order over source, language and size.

    Row counts of shards differ by at most one. ``size`` is the UTF-8 bytes of the text plus
    16. Null texts, sources and languages are placed like empty ones; repeated rows each get a
    slot of their own; an empty table gives an empty result. ``carry`` names columns to keep.
    """
    rows = docs.select(
        "doc_id", "source", "lang",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"), *carry,
    )
    rows = stored(rows, "shard-metadata")
    ranked = stored(with_text_rank(with_text_rank(rows, "source"), "lang"), "ranked-metadata")
    placed = hilbert_order(ranked, {"source": F.col("rank_source"), "lang": F.col("rank_lang"), "size": F.col("size")})
    ordered = running_total(placed.withColumn("one", F.lit(1)), ["place", "text_crc32", "doc_id", "size"], "one", "curve-order")
    total = rows.count()
    # The last shard whose first row, floor(shard * total / shards), is at or before this row.
    of = F.expr(f"((before + 1) * {shards} - 1) div {max(total, 1)}")
    return ordered.withColumn("shard", of.cast("int")).select(
        "doc_id", "size", "text_crc32", "shard",
        (F.col("before") - F.expr(f"(shard * {total}L) div {shards}")).cast("long").alias("slot"), "source", "lang", "place", *carry,
    )


def write_shards(docs: DataFrame, path: str, shards: int = 40, files: int | None = None) -> None:
    """Write the rows of ``docs`` as Parquet below ``path``, a folder ``shard=<n>`` each, in curve order.

    ``files`` is about how many files to write in all, one a shard at least. Each covers a short
    run of the curve, so a filter on source, language or size skips most files by their statistics.
    """
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    places = shard_documents(numbered, shards, ["_row"]).select("_row", "shard", "slot")
    rows = numbered.join(places, "_row").repartitionByRange(max(files or 0, shards), "shard", "slot").sortWithinPartitions("shard", "slot")
    rows.drop("_row", "slot").write.partitionBy("shard").parquet(path)


def shards_by_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Cut the corpus into 40 shards of equal row counts along the metadata curve."""
    out = shard_documents(table(spark, folder, "documents"), 40)
    return out.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "place")
