"""Near-duplicate documents by a grouped prefix join on five-word shingles.

Two sets can only reach the threshold if they share one of their first shingles in an order
that all documents use: rare ones by fingerprint first, frequent ones last. Documents with the
same first shingles and the same size form one group, and only groups are joined. Group
pairs are filtered by size and by bit sketches that bound the overlap from above, then
expanded to their members, which are verified on whole sets.

Groups of near copies are not paired up. Each set is first verified against the most typical
set it may belong with; sets linked that way need no further pairs among themselves, and the
remaining candidates are those between sets not yet connected. What stands before the first
shingle two sets share is missing from the other, so a pair that may link shares one early in
the order of at least one of them: versions of one text that differ too much never meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parquetry.llm.tables import only_rows, row_key, stored
from parquetry.llm.words import BLOCK_BYTES, blocks, documents_of, mix, window_codes, words_of
from parquetry.sources.tables import table

SHINGLE = 5
PERCENT = 80
FREQUENT = 50_000  # shingles that get a place at the end of the order; a matter of speed only
DOC_BITS = 10
SKETCH = 8  # 64-bit words in a sketch


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Document and 53-bit fingerprint of every shingle; a shorter text is one shingle."""
    words = words_of(texts, lower=True)
    doc, n = documents_of(words), np.diff(words.first)
    docs, codes = [], []
    for size, code in zip(range(1, SHINGLE + 1), window_codes(words.codes, *range(1, SHINGLE + 1)), strict=True):
        if size < SHINGLE:
            own = np.flatnonzero(n == size)
            docs.append(own)
            codes.append(code[words.first[own]] ^ np.uint64(size))
        elif len(code):
            whole = doc[: len(code)] == doc[SHINGLE - 1 :]
            docs.append(doc[: len(code)][whole])
            codes.append(code[whole])
    return np.concatenate(docs), np.concatenate(codes) & np.uint64(2**53 - 1)


def frequent_shingles(texts: DataFrame, most: int = FREQUENT) -> np.ndarray:
    """Fingerprints of at most ``most`` of the most frequent shingles, rarest first.

    Each task counts what stands at least three times in a stretch of its texts, so it emits little.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in blocks(batch.column(0), 4 * BLOCK_BYTES):
                code, count = np.unique(_shingles(batch.column(0)[low:high])[1], return_counts=True)
                often = count >= 3
                yield pa.RecordBatch.from_arrays([pa.array(code[often].view(np.int64)), pa.array(count[often])], ["code", "count"])

    counted = texts.select("text").mapInArrow(run, "code long, count long").groupBy("code").agg(F.sum("count").alias("count"))
    rows = counted.filter("count >= 20").orderBy(F.desc("count"), "code").limit(most).collect()
    return np.array([r["code"] for r in reversed(rows)], dtype=np.uint64)


def _ordered_sets(texts: pa.Array, frequent: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of a block in the common order, the document of each, and how many each document has."""
    doc, code = _shingles(texts)
    if len(frequent) and len(code):
        at = np.minimum(np.searchsorted(frequent, code), len(frequent) - 1)
        code = np.where(frequent[at] == code, np.uint64(2**53) + places[at], code)
    both = np.sort(doc.astype(np.uint64) << np.uint64(64 - DOC_BITS) | code)
    both = both[np.diff(both, prepend=both[:1] - np.uint64(1)) != 0]
    doc = (both >> np.uint64(64 - DOC_BITS)).astype(np.int64)
    return both & np.uint64(2 ** (64 - DOC_BITS) - 1), doc, np.bincount(doc, minlength=len(texts))


def _small_blocks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    for low, high in blocks(texts):
        for at in range(low, high, 2**DOC_BITS - 1):
            yield at, min(at + 2**DOC_BITS - 1, high)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values.view(np.int64)))


def _wide_sketches(mixed: np.ndarray, first: np.ndarray, n: np.ndarray) -> pa.Array:
    """For sets too large for the common sketch, one of a bit or more per element; null for others."""
    found: list[np.ndarray | None] = []
    for at, size in zip(first, n, strict=True):
        bits = 1 << int(size - 1).bit_length() if size > 32 * SKETCH else 0
        counts = np.bincount((mixed[at : at + size] & np.uint64(bits - 1)).astype(np.int64), minlength=bits) if bits else None
        found.append(None if counts is None else np.packbits((counts & 1).astype(np.uint8)).view(np.int64))
    return pa.array(found, pa.list_(pa.int64()))


def shingle_sets(texts: DataFrame, frequent: np.ndarray, whole: bool) -> DataFrame:
    """Per text its set: all of it if ``whole``, else size, digest, prefix and sketch."""
    by_code = np.argsort(frequent)
    shared = texts.sparkSession.sparkContext.broadcast((frequent[by_code], by_code.astype(np.uint64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text")
            for low, high in _small_blocks(column):
                code, doc, n = _ordered_sets(column[low:high], *shared.value)
                if whole:
                    yield pa.RecordBatch.from_arrays([batch.column(0)[low:high], _lists(code, n)], ["set", "shingles"])
                    continue
                first = np.cumsum(n) - n
                prefix = np.where(n > 0, n - (PERCENT * n + 99) // 100 + 1, 0)
                head = np.arange(len(code)) - first[doc] < prefix[doc]
                mixed = mix(code.copy())
                digests = []
                for salt in (np.uint64(1), np.uint64(0x9E3779B97F4A7C15)):
                    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(mixed + salt))])
                    digests.append((total[first + n] - total[first]).view(np.int64))
                bits = np.bincount(doc * 64 * SKETCH + (mixed % np.uint64(64 * SKETCH)).astype(np.int64), minlength=(high - low) * 64 * SKETCH) & 1
                sketch = np.packbits(bits.astype(np.uint8)).view(np.int64).reshape(-1, SKETCH)
                columns = [*batch.slice(low, high - low).columns[:2], pa.array(n), *map(pa.array, digests), _lists(code[head], prefix), _wide_sketches(mixed, first, n), *(pa.array(np.ascontiguousarray(sketch[:, i])) for i in range(SKETCH))]
                yield pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "n", "a", "b", "prefix", "wide", *(f"s{i}" for i in range(SKETCH))])

    if whole:
        return texts.select("set", "text").mapInArrow(run, "set long, shingles array<long>")
    sketch = ", ".join(f"s{i} long" for i in range(SKETCH))
    return texts.select("key", "doc_id", "text").mapInArrow(run, f"key long, doc_id {dict(texts.dtypes)['doc_id']}, n long, a long, b long, prefix array<long>, wide array<long>, {sketch}")


def _may_link(one: str, other: str) -> Column:
    """False only for pairs that cannot reach the threshold: sizes too far apart, or sketches that differ in too many bits."""
    apart = " + ".join(f"bit_count({one}.s{i} ^ {other}.s{i})" for i in range(SKETCH))
    n, m = f"{one}.n", f"{other}.n"
    return F.expr(f"100 * least({n}, {m}) >= {PERCENT} * greatest({n}, {m}) AND {100 + PERCENT} * ({apart}) <= {100 - PERCENT} * ({n} + {m})")


# Bits in which two wide sketches differ. Sizes that may link need sketches of equal length or one twice the other, which folds.
_WIDE_APART = """aggregate(transform(sequence(0, least(size(one_wide), size(other_wide)) - 1), i -> bit_count(
    one_wide[i] ^ if(size(one_wide) > size(other_wide), one_wide[i + size(other_wide)], 0L)
    ^ other_wide[i] ^ if(size(other_wide) > size(one_wide), other_wide[i + size(one_wide)], 0L))), 0, (a, b) -> a + b)"""


def _may_link_by_wide(one: str, other: str) -> Column:
    """False only for pairs of large sets that differ too much by their wide sketches."""
    close = f"one_wide IS NULL OR other_wide IS NULL OR {100 + PERCENT} * {_WIDE_APART} <= {100 - PERCENT} * ({one}.n + {other}.n)"
    return F.expr(close.replace("one_wide", f"{one}.wide").replace("other_wide", f"{other}.wide"))


def _verified(pairs: DataFrame, texts: DataFrame, sets: DataFrame, frequent: np.ndarray, name: str) -> DataFrame:
    """Those pairs (``one``, ``other``) of sets whose whole shingle sets reach the threshold."""
    one, other = (sets.select(F.col("set").alias(k), "n", "wide").alias(f"{k}_set") for k in ("one", "other"))
    pairs = stored(pairs.join(one, "one").join(other, "other").filter(_may_link_by_wide("one_set", "other_set")).select("one", "other"), f"{name}-pairs")
    needed = pairs.select(F.explode(F.array("one", "other")).alias("set")).distinct()
    needed = needed.join(sets.select("set", "key"), "set")
    found = stored(shingle_sets(texts.join(needed, "key").select("set", "text"), frequent, True), f"{name}-sets")
    one, other = (found.select(F.col("set").alias(k), F.col("shingles").alias(f"{k}_shingles")) for k in ("one", "other"))
    both = F.size(F.array_intersect("one_shingles", "other_shingles"))
    union = F.size("one_shingles") + F.size("other_shingles") - both
    return stored(pairs.join(one, "one").join(other, "other").filter(100 * both >= PERCENT * union).select("one", "other").distinct(), f"{name}-links")


def _early() -> Column:
    """Whether so little stands before a set's shingle that a set of its own size may share it first."""
    return F.expr(f"{100 + PERCENT} * i <= {100 - PERCENT} * n")


def _may_share_first(one: str, other: str) -> Column:
    """False for pairs that cannot reach the threshold if this is the first shingle they share."""
    return F.expr(f"{100 + PERCENT} * least({one}.n - {one}.i, {other}.n - {other}.i) >= {PERCENT} * ({one}.n + {other}.n)")


def _components(links: DataFrame) -> DataFrame:
    """``set`` and ``label`` for every set that has a link.

    Each round joins every set with its smallest neighbour and keeps only the links between
    sets still apart, so later rounds have ever less to read.
    """
    edges = stored(links.select(F.explode(F.expr("array(struct(one AS set, other), struct(other AS set, one AS other))")).alias("e")).select("e.*").distinct(), "links")
    labels = edges.select("set").distinct().withColumn("label", F.col("set"))
    while not edges.isEmpty():
        near = edges.groupBy("set").agg(F.least(F.min("other"), "set").alias("near"))
        ahead = near.select(F.col("set").alias("near"), F.col("near").alias("to"))
        moved = stored(near.join(ahead, "near").select("set", "to"), "moved-labels")
        labels = stored(labels.join(moved.withColumnRenamed("set", "label"), "label", "left").select("set", F.coalesce("to", "label").alias("label")), "labels")
        there = moved.select(F.col("set").alias("other"), F.col("to").alias("there"))
        edges = stored(edges.join(moved, "set").join(there, "other").filter("to != there").select(F.col("to").alias("set"), F.col("there").alias("other")).distinct(), "links")
    return labels


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row: ``n_shingles`` and ``component_id``, the smallest id it is linked with through any chain.

    ``key`` and ``label`` name the row and its component; texts without words have no label.

    Two texts link when their sets of five-word shingles, A-Z lower-cased, have a Jaccard
    similarity of 0.8 or more. A text of fewer words is one shingle; texts without words link
    with nothing. Rows that repeat a text share a component. An empty table gives an empty result.
    """
    texts = docs.select(row_key().alias("key"), "doc_id", "text")
    frequent = frequent_shingles(texts)
    rows = stored(shingle_sets(texts, frequent, False), "shingle-sets").withColumn("group", F.xxhash64("prefix", "n"))
    sketch = [f"s{i}" for i in range(SKETCH)]
    full = rows.filter("n > 0")
    sets = stored(
        full.groupBy("group", "a", "b", "n", "wide", *sketch).agg(F.min("key").alias("key")).withColumn("set", F.monotonically_increasing_id()), "distinct-sets"
    )
    groups = full.groupBy("group").agg(F.first("prefix").alias("prefix"))
    postings = groups.select("group", F.posexplode("prefix").alias("i", "code"))
    common = postings.groupBy("code").count().filter("count > 1").select("code")
    shared = stored(postings.join(common, "code"), "shared-shingles")

    # The group most of whose first shingles occur elsewhere is the most typical of those that share one.
    leads = sets.groupBy("group").agg(F.min_by(F.struct("set", "n", *sketch), "set").alias("lead"), F.count("*").alias("members"))
    typical = shared.groupBy("group").count().join(leads.select("group", "lead.n"), "group").select("group", (F.col("count") / F.col("n")).alias("share"), "n")
    known = shared.join(typical, "group")
    leaders = known.groupBy("code").agg(F.max(F.struct("share", "group", "n")).alias("leader"))
    chosen = (
        known.join(leaders, "code")
        .filter(f"group != leader.group AND 100 * least(n, leader.n) >= {PERCENT} * greatest(n, leader.n)")
        .groupBy("group").agg(F.mode("leader.group", True).alias("leader"))
    )
    toward = chosen.union(leads.select("group", F.col("group").alias("leader")))
    own, lead = sets.alias("own"), leads.select(F.col("group").alias("leader"), "lead.*").alias("lead")
    first = own.join(toward, "group").join(lead, "leader").filter("own.set != lead.set").filter(_may_link("own", "lead"))
    links = _verified(first.select(F.col("own.set").alias("one"), F.col("lead.set").alias("other")), texts, sets, frequent, "leader")
    labels = _components(links)

    # What is left to find lies between sets that are not connected yet. Sets of one group share all of their
    # first shingles and have only been compared with their lead, so they are also listed under the group itself.
    within = leads.filter("members > 2").select("group", F.lit(0).alias("i"), F.col("group").alias("code"))
    labelled = sets.select("group", "set", "n").join(labels, "set", "left").withColumn("label", F.coalesce("label", "set"))
    members = stored(shared.unionByName(within).join(labelled, "group").drop("group"), "labelled-shingles")
    mixed = members.groupBy("code", "label").count().groupBy("code").agg(F.max_by("label", F.struct("count", "label")).alias("most"), F.count("*").alias("labels")).filter("labels > 1")
    entries = members.join(mixed, "code").join(sets.select("set", "wide", *sketch), "set")
    entries = stored(entries.withColumn("apart", F.col("label") != F.col("most")).withColumn("early", _early()), "mixed-shingles", "zstd")  # sketches repeat for each shingle of a set
    apart = entries.filter("apart").alias("one")

    def met(other: DataFrame, one: DataFrame = apart) -> DataFrame:
        found = one.join(other.alias("other"), (F.col("one.code") == F.col("other.code")) & (F.col("one.label") != F.col("other.label")) & _may_share_first("one", "other") & _may_link("one", "other") & _may_link_by_wide("one", "other"))
        return found.select(F.least("one.set", "other.set").alias("one"), F.greatest("one.set", "other.set").alias("other"))

    rest = met(entries.filter("early")).union(met(entries.filter("NOT early AND NOT apart"), apart.filter("early"))).distinct()
    more = _verified(rest, texts, sets, frequent, "further")
    labels = _components(links.union(more))

    component = sets.join(labels, "set", "left").select("group", "a", "b", F.coalesce("label", "set").alias("label"))
    members = rows.select("key", "doc_id", "n", "group", "a", "b").join(component, ["group", "a", "b"], "left")
    smallest = members.groupBy("label").agg(F.min("doc_id").alias("component_id")).filter("label IS NOT NULL")
    return members.join(smallest, "label", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), "key", "label")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest id; texts without words all stay."""
    found = near_duplicates(docs)
    staying = found.filter("label IS NOT NULL").groupBy("label").agg(F.min_by("key", F.struct("doc_id", "key")).alias("key"))
    return only_rows(docs, staying.select("key").union(found.filter("label IS NULL").select("key")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents over the whole corpus."""
    return near_duplicates(table(spark, folder, "documents")).drop("key", "label")
