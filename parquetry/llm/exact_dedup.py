"""Exact duplicates by an index of live text digests behind cuckoo filters.

The index is a table of live digests dealt into buckets. To change a bucket, one task puts
its digests into a cuckoo filter, which answers "surely new" from two bytes a digest; only
hits are compared with the full digests stored beside it. Digests can be inserted and
deleted, and a filter that overflows is rebuilt, twice as large, from the stored digests.
"""

from __future__ import annotations

import random
from array import array

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parquetry.llm.tables import only_rows, row_key, stored
from parquetry.sources.tables import table

INDEX_SCHEMA = "bucket int, digest binary, keep_id long, copies long"
SLOTS = 4
NO_ID = 2**63 - 1  # stands for a null id, after all others


class CuckooFilter:
    """Sixteen-bit fingerprints in buckets of four, each in one of two places."""

    def __init__(self, capacity: int):
        size = 4
        while size * SLOTS * 0.85 < capacity:
            size *= 2
        self.mask = size - 1
        self.slots = array("H", bytes(2 * SLOTS * size))
        self.random = random.Random(size)

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[8:10], "little") or 1
        first = int.from_bytes(digest[:8], "little") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, place: int, mark: int) -> int:
        return place ^ (mark * 0x5BD1E995 & self.mask)

    def __contains__(self, digest: bytes) -> bool:
        mark, a, b = self._places(digest)
        return mark in self.slots[a * SLOTS : (a + 1) * SLOTS] or mark in self.slots[b * SLOTS : (b + 1) * SLOTS]

    def _swap(self, place: int, old: int, new: int) -> bool:
        for i in range(place * SLOTS, (place + 1) * SLOTS):
            if self.slots[i] == old:
                self.slots[i] = new
                return True
        return False

    def add(self, digest: bytes) -> bool:
        """Insert; False when the filter has overflowed and must be rebuilt."""
        mark, a, b = self._places(digest)
        if self._swap(a, 0, mark) or self._swap(b, 0, mark):
            return True
        place = self.random.choice((a, b))
        for _ in range(500):  # push a fingerprint on to its other place until one is free
            i = place * SLOTS + self.random.randrange(SLOTS)
            mark, self.slots[i] = self.slots[i], mark
            place = self._other(place, mark)
            if self._swap(place, 0, mark):
                return True
        return False

    def remove(self, digest: bytes) -> None:
        mark, a, b = self._places(digest)
        self._swap(a, mark, 0) or self._swap(b, mark, 0)


class LiveDigests:
    """One bucket of the index: a filter in front of stored digests."""

    def __init__(self, capacity: int = 64):
        self.capacity = max(capacity, 64)
        self.filter = CuckooFilter(self.capacity)
        self.content: dict[bytes, list[int]] = {}  # digest: smallest id, copies

    def _rebuild(self) -> None:
        while True:
            self.capacity *= 2
            self.filter = CuckooFilter(self.capacity)
            if all(map(self.filter.add, self.content)):
                return

    def insert(self, digest: bytes, doc_id: int, copies: int) -> None:
        if digest in self.filter and (held := self.content.get(digest)):  # a hit counts once the full digest agrees
            held[0] = min(held[0], doc_id)
            held[1] += copies
            return
        self.content[digest] = [doc_id, copies]
        if not self.filter.add(digest):
            self._rebuild()

    def delete(self, digest: bytes, copies: int) -> None:
        if digest in self.filter and (held := self.content.get(digest)):
            held[1] -= copies
            if held[1] <= 0:
                del self.content[digest]
                self.filter.remove(digest)


def text_digest(text: str = "text") -> Column:
    """SHA-256 of a text whose runs of blanks count as one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " "), 256))


def _rows(bucket: int, held: LiveDigests) -> pd.DataFrame:
    return pd.DataFrame({"bucket": bucket, "digest": list(held.content), "keep_id": [x[0] for x in held.content.values()], "copies": [x[1] for x in held.content.values()]})


def _inserted(rows: pd.DataFrame, more: int = 0) -> LiveDigests:
    held = LiveDigests(len(rows) + more)
    for digest, keep_id, copies in zip(rows["digest"], rows["keep_id"], rows["copies"], strict=True):
        held.insert(digest, keep_id, copies)
    return held


def _bucket(digest: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(buckets)).cast("int").alias("bucket")


def index_buckets(rows: int) -> int:
    """Buckets of about 20,000 digests each."""
    return max(256, -(-rows // 20_000))


def build_index(digests: DataFrame, buckets: int) -> DataFrame:
    """The index of ``digests`` (columns ``doc_id``, ``digest``): smallest id and copies of each digest.

    Digests are summed before the shuffle and over 32 parts of the ids, so a hot text sends few rows.
    """
    parts = (
        digests.groupBy("digest", F.pmod(F.xxhash64("doc_id"), F.lit(32)).alias("part"))
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))
        .select(_bucket("digest", buckets), "digest", F.coalesce("keep_id", F.lit(NO_ID)).alias("keep_id"), "copies")
    )
    return parts.groupBy("bucket").applyInPandas(lambda rows: _rows(rows["bucket"].iloc[0], _inserted(rows)), INDEX_SCHEMA)


def change_index(index: DataFrame, documents: DataFrame, inserted: DataFrame, deleted: DataFrame, buckets: int) -> tuple[DataFrame, DataFrame]:
    """The index and its ``documents`` after inserting and then deleting some (columns ``doc_id``, ``digest``).

    ``documents`` are those that the index holds. A digest lives while one of them has it, and its
    ``keep_id`` is the smallest id among those. Deleting what is not there changes nothing.
    ``buckets`` must stay the same over the life of an index.
    """
    changes = inserted.select("doc_id", "digest", F.lit(1).alias("n")).union(deleted.select("doc_id", "digest", F.lit(-1).alias("n")))
    net = documents.select("doc_id", "digest", F.lit(1).alias("n")).union(changes).groupBy("doc_id", "digest").agg(F.sum("n").alias("n"))
    live = stored(net.filter("n > 0").select("digest", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("copy"), "doc_id").select("doc_id", "digest"), "live-documents")
    touched = changes.select("digest").distinct()
    now = live.join(touched, "digest", "left_semi").groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))
    state = touched.join(now, "digest", "left").select(_bucket("digest", buckets), "digest", F.coalesce("keep_id", F.lit(NO_ID)).alias("keep_id"), F.coalesce("copies", F.lit(0)).alias("copies"))

    def change(old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        held = _inserted(old, len(new))
        for digest, keep_id, copies in zip(new["digest"], new["keep_id"], new["copies"], strict=True):
            held.delete(digest, NO_ID)
            if copies:
                held.insert(digest, keep_id, copies)
        return _rows((old if len(old) else new)["bucket"].iloc[0], held)

    return index.groupBy("bucket").cogroup(state.groupBy("bucket")).applyInPandas(change, INDEX_SCHEMA), live


def first_copies(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: the id that stays for its text, the size of its group, whether it stays, and the row key.

    Texts are equal when they are the same after each run of blanks is made one space; null
    counts as empty. The smallest ``doc_id`` stays; among rows that repeat that id, all do.
    A null id stays only where a text has no other. An empty table gives an empty result.
    """
    digests = stored(docs.select("doc_id", row_key().alias("key"), text_digest().alias("digest")), "text-digests")
    index = build_index(digests, index_buckets(digests.count()))
    groups = index.filter("copies > 1").select("digest", F.nullif("keep_id", F.lit(NO_ID)).alias("first"), "copies")
    return digests.join(groups, "digest", "left").select(
        "doc_id",
        F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("first")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (F.col("copies").isNull() | F.col("doc_id").eqNullSafe(F.col("first"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "key",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of each text, with the columns of ``docs``."""
    staying = first_copies(docs).filter("kept").groupBy("text_sha256").agg(F.min("key").alias("key"))
    return only_rows(docs, staying, once=True)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document of the corpus, which copy of its text stays."""
    return first_copies(table(spark, folder, "documents")).drop("key")
